"""Step-by-step reference Dutch stemmer, used to verify the regex implementation."""

VOWELS = "aeiouyè"


def stem(word):
    letters = list(word.translate(str.maketrans("äëïöüáéíóú", "aeiouaeiou")))
    for index, letter in enumerate(letters):
        after_vowel = index > 0 and letters[index - 1] in VOWELS
        before_vowel = index + 1 < len(letters) and letters[index + 1] in VOWELS
        if letter == "y" and (index == 0 or after_vowel):
            letters[index] = "Y"
        elif letter == "i" and after_vowel and before_vowel:
            letters[index] = "I"
    word = "".join(letters)

    def find_region_start(start):
        indices = range(start + 1, len(word))
        candidates = (
            i + 1 for i in indices if word[i - 1] in VOWELS and word[i] not in VOWELS
        )
        return next(candidates, len(word))

    r1, r2 = max(find_region_start(0), 3), find_region_start(find_region_start(0))

    def strip_suffix(suffix, region_start, not_after=(), undouble=False):
        nonlocal word
        base = word.removesuffix(suffix)
        if base == word or len(base) < region_start or base.endswith(tuple(not_after)):
            return False
        word = base[:-1] if undouble and base.endswith(("kk", "dd", "tt")) else base
        return True

    def strip_en(suffix="en"):
        return strip_suffix(suffix, r1, [*VOWELS, "gem"], undouble=True)

    if word.endswith("heden"):
        if strip_suffix("heden", r1):
            word += "heid"
    elif not (strip_en() or strip_en("ene") or strip_suffix("s", r1, VOWELS + "j")):
        strip_suffix("se", r1, VOWELS + "j")
    e_removed = strip_suffix("e", r1, VOWELS, undouble=True)
    if strip_suffix("heid", r2, "c"):
        strip_en()
    if strip_suffix("end", r2) or strip_suffix("ing", r2):
        if not strip_suffix("ig", r2, "e") and word.endswith(("kk", "dd", "tt")):
            word = word[:-1]
    elif strip_suffix("lijk", r2):
        strip_suffix("e", r1, VOWELS, undouble=True)
    elif not (strip_suffix("ig", r2, "e") or strip_suffix("baar", r2)) and e_removed:
        strip_suffix("bar", r2)
    if len(word) > 3 and word[-3:-1] in ("aa", "ee", "oo", "uu"):
        if word[-4] not in VOWELS and word[-1] not in VOWELS + "I":
            word = word[:-2] + word[-1]
    return word.lower()
