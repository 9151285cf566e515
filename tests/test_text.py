import random
from datetime import datetime, timezone

from registerkit.functions import formats, text
from registerkit.functions.stemming import dutch_stem
from tests.builders import make_df
from tests.plain_stemmer import stem


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function and return a mapping from each input value to its result."""
    result_df = make_df(
        spark, list(enumerate(values)), f"place int, v {data_type}"
    ).select("place", function("v"))
    return dict(zip(values, (result for _, result in sorted(result_df.collect()))))


def test_address_labels_preserve_letter_and_suffix_positions(spark):
    address_parts = [
        ("Dam", 1, None, None, "Aa"),
        ("Dam", 1, None, "bis", "Aa"),
        ("Dam", 1, " ", "", "Aa"),
        ("Oude Kade", 7, "A", None, "Oude-Loo"),
        ("Dam", None, "A", None, "Aa"),
    ]
    df = make_df(spark, address_parts, "s string, n int, l string, x string, t string")
    labelled_df = df.select(text.address_label(*df.columns).alias("label"))
    tokenized_df = labelled_df.withColumn("tokens", text.search_tokens("label"))
    formatted_df = tokenized_df.select("label", text.format_search_tokens("tokens"))
    assert list(map(tuple, formatted_df.collect())) == [
        ("Dam 1  Aa", "1:2 aa:3 dam:1"),
        ("Dam 1 bis Aa", "1:2 aa:4 bis:3 dam:1"),
        ("Dam 1  Aa", "1:2 aa:3 dam:1"),
        ("Oude Kade 7 A Oude-Loo", "7:3 a:4 kade:2 loo:6 oude:1,5"),
        (None, None),
    ]


def test_tokens_are_alphanumeric_sequences(spark):
    expected = {"'s-Éénde_12a\t½": ["s", "éénde", "12a", "½"], "-- ": [], None: None}
    assert apply_column_function(spark, text.tokens, expected) == expected
    assert apply_column_function(spark, text.search_tokens, ["?"]) == {"?": []}


def test_postcode_normalization_validation_and_prefix(spark):
    values = ["1234AB", " 1234 ab", "1234AB\n", "12", " ", None]
    assert list(apply_column_function(spark, text.postcode_key, values).values()) == [
        "1234AB",
        "1234AB",
        "1234AB\n",
        "12",
        None,
        None,
    ]
    assert list(apply_column_function(spark, text.is_postcode, values).values()) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]
    assert apply_column_function(spark, text.postcode_prefix, ["1234AB", "12"]) == {
        "1234AB": "1234",
        "12": "12",
    }


def test_is_url_requires_full_match_and_host(spark):
    valid = ["http://full", "svn+ssh://a-b.example:22/x?y=1#z", "https://example.org?"]
    invalid = [
        "not a url",
        "http://",
        "http://a/b c",
        "http://a:/",
        "http://a\n",
        "1ttp://a",
        "http://é.org",
        "",
        None,
    ]
    assert apply_column_function(spark, text.is_url, valid + invalid) == {
        url: url in valid for url in valid + invalid
    }


def test_formats_timestamps_in_utc_during_session_dst_gap(spark):
    timestamp = datetime(2025, 3, 30, 2, 5, 59, tzinfo=timezone.utc)
    assert apply_column_function(
        spark, formats.format_timestamp, [timestamp], "timestamp"
    ) == {timestamp: "30-Mar/2025 02:05"}


def test_abbreviate_at_width_boundary(spark):
    values = ["ab", "abc", "abcd", None]
    prefixes = apply_column_function(
        spark, lambda v: formats.abbreviate(v, 3, keep="start"), values
    )
    suffixes = apply_column_function(
        spark, lambda v: formats.abbreviate(v, 3, keep="end"), values
    )
    assert list(prefixes.values()) == ["ab", "abc", "abc...", None]
    assert list(suffixes.values()) == ["ab", "...abc", "...bcd", None]


def test_dutch_stems(spark):
    expected = {
        "straat": "strat",
        "straten": "strat",
        "lichamelijke": "licham",
        "lichamelijkheden": "licham",
        "lichtgevoeligheid": "lichtgevoel",
        "lichtzinnige": "lichtzinn",
        "opheffende": "opheff",
        "ophoging": "ophog",
        "lichtste": "lichtst",
        "bakken": "bak",
        "hoeve": "hoev",
        "kade": "kad",
        "ode": "ode",
        "heden": "heden",
        "bereikbare": "bereik",
        "mooie": "mooi",
        "wég": "weg",
        "12a": "12a",
    }
    assert apply_column_function(spark, dutch_stem, expected) == expected


def test_dutch_stem_matches_reference_implementation(spark):
    rng = random.Random(10)
    fragments = "a oo e ë i y j k dd t c gem s en ene heden heid end ing ig lijk baar bar".split()
    words = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(30_000)
    }
    stems = apply_column_function(spark, dutch_stem, words)
    assert {
        word: actual for word, actual in stems.items() if actual != stem(word)
    } == {}
