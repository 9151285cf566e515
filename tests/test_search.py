import random
from os.path import commonprefix

from registerkit import model
from registerkit.operators.search import TokenIndex
from registerkit.plans import search
from registerkit.plans.addresses import with_search_tokens
from registerkit.plans.matching import match_addresses
from registerkit.plans.postcodes import infer_postcodes
from tests.builders import make_df, table, collect_tuples

LABELS = [
    (1, "Molenstraat 1  Zuidhoek"),
    (2, "Molenstraat 1 A Zuidhoek"),
    (3, "Molenstraat 12345  Zuidhoek"),
    (4, "Achter de Hoven 1  Ëlst"),
    (5, None),
]


def addresses(spark, labels=LABELS):
    return {"adres": make_df(spark, labels, "nummeraanduiding long, label string")}


def run_search(spark, search_fn, texts, derived_tables=None):
    """Return the search results for each query text. The typos in these tests are synthetic."""
    rows = [
        {"request_id": i, "request_kind": "text", "query_text": text}
        for i, text in enumerate(texts)
    ]
    matches = collect_tuples(
        search_fn(
            table(spark, model.REQUESTS, rows * 2), derived_tables or addresses(spark)
        )
    )
    return {
        text: [row[1:] for row in matches if row[0] == i]
        for i, text in enumerate(texts)
    }


def test_containment_matches_brute_force_with_rare_and_common_tokens(spark):
    rng = random.Random(7)
    vocabulary = [*"aaaaabbbbcccdde", *(f"w{i}" for i in range(30))]

    def make_token_sets(count, max_tokens):
        return [
            (key, sorted(set(rng.choices(vocabulary, k=rng.randint(0, max_tokens)))))
            for key in range(count)
        ]

    documents = make_token_sets(150, 6)
    queries = [
        *make_token_sets(150, 3),
        (-1, ["a", "unknown"]),
        (-2, None),
    ]
    index = TokenIndex(
        make_df(spark, documents, "d int, tokens array<string>"), common_token=10
    )
    matches_df = index.containing(
        make_df(spark, queries, "q int, tokens array<string>")
    )
    assert collect_tuples(matches_df, "q", "d") == [
        (q, d)
        for q, query_tokens in queries
        for d, document_tokens in documents
        if query_tokens and set(query_tokens) <= set(document_tokens)
    ]


def test_fuzzy_search_allows_only_one_edit_in_one_long_word(spark):
    expected = {
        "ZUIDHOEK, molenstraat 1 1": [(1, 0), (2, 0)],
        "molenstrat 1 a": [(2, 1)],
        "mollenstraat a": [(2, 1)],
        "molenstraet a": [(2, 1)],
        "hoven ëlstt": [(4, 1)],
        "molenstrat zuidhok": [],
        "molnestraat": [],
        "hoven elst": [],
        "molenstraat 12346": [],
        "molen": [],
        "zuidhoek " * 3000 + "a": [(2, 0)],
        "?": [],
        None: [],
    }
    assert run_search(spark, search.fuzzy_search, expected) == expected


def test_fuzzy_search_on_precomputed_tokens_matches_brute_force(spark):
    def is_one_edit_apart(a, b):
        offset = len(commonprefix([a, b]))
        return (
            a[offset + 1 :] in (b[offset + 1 :], b[offset:])
            or a[offset:] == b[offset + 1 :]
        )

    def count_edits(text, label):
        missing = set(text.split()) - set(label.split())
        has_fuzzy_match = (
            len(word) >= 5
            and any(is_one_edit_apart(word, token) for token in label.split())
            for word in missing
        )
        return len(missing) if len(missing) <= 1 and all(has_fuzzy_match) else None

    rng = random.Random(3)
    words = "kerkstraat kerkstraet kerkstrat westdorp westdorpe dorp dorps 1 2".split()
    labels = list(enumerate(" ".join(rng.sample(words, 3)) for _ in range(30)))
    labels.append((30, "kerkstraat 1 westdorp"))
    texts = {" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(150)}
    texts = sorted({*texts, "kerkstraat kerkstraet 1 westdorp"})
    derived_tables = {
        "adres": with_search_tokens(addresses(spark, labels)["adres"]).drop("label")
    }
    assert run_search(spark, search.fuzzy_search, texts, derived_tables) == {
        text: [
            (key, count_edits(text, label))
            for key, label in labels
            if count_edits(text, label) is not None
        ]
        for text in texts
    }


def test_stemmed_search_ignores_inflection_accents_and_stop_words(spark):
    expected = {
        "de Molenstraten 12345 te Zuidhoek": [(3,)],
        "achter hoven elst": [(4,)],
        "de het": [],
    }
    assert run_search(spark, search.stemmed_search, expected) == expected


def test_matching_without_confirmed_requests_prefers_the_closest_label(spark):
    expected = {
        "Molenstraat 1 Zuidhoek": 1,
        "MOLENSTRAT 1 a": 2,
        "Achter de Hoven 1 Elders": 4,
        "Achter de Hoven Hovenn 1 Ëlst Elders": 4,
        "xyz": None,
        "": None,
    }
    requests_df = make_df(
        spark, list(enumerate(expected)), "request_id long, query_text string"
    )
    confirmed_df = make_df(spark, [], "request_id long, confirmed_number long")
    matches_df = match_addresses(requests_df, confirmed_df, addresses(spark))
    assert collect_tuples(matches_df, "request_id", "predicted_number") == list(
        enumerate(expected.values())
    )


def test_postcode_inference_uses_parity_when_street_sides_differ(spark):
    training_rows = [
        (1, house_number, "EVEN" if house_number % 2 == 0 else "ODD")
        for house_number in range(40)
        if house_number not in (10, 12, 14)
    ]
    rows = [
        *training_rows,
        (1, 12, None),
        (1, 2_000_000_001, None),
        (2, 1, "ONLY"),
        (2, 2, None),
        (3, 1, None),
    ]
    predictions_df = infer_postcodes(
        make_df(spark, rows, "street_id long, huisnummer int, known_postcode string")
    )
    assert collect_tuples(
        predictions_df, "street_id", "huisnummer", "predicted_postcode"
    ) == [
        (1, 12, "EVEN"),
        (1, 2_000_000_001, "ODD"),
        (2, 2, "ONLY"),
        (3, 1, None),
    ]
