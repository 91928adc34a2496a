"""Tests for the English stemmer. Inline messages and words generated from suffixes are synthetic."""

import random
import re
from collections import Counter, defaultdict

from forgepulse.functions.stems import stem
from forgepulse.text.discourse import emotion_counts
from forgepulse.text.terms import repo_term_weights
from forgepulse.text.vocabulary import word_stems
from tests.support import connect_duckdb, rows

EXPECTED_STEMS = """
    is:is by:by sky:sky skies:sky news:news dying:die singly:singl innings:inning succeeds:succeed exceeded:exceed
    caresses:caress ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi virus:virus dog's:dog 'tis:tis
    agreed:agre feed:feed sing:sing hoped:hope hopping:hop added:ad filing:file falling:fall luxuriated:luxuri
    troubled:troubl sized:size snowing:snow aged:age knowingly:know cry:cri say:say saying:say yearly:year boyish:boyish
    relational:relat rational:ration valency:valenc organization:organ decisiveness:decis sensibility:sensibl
    analogy:analog pedagogy:pedagogi quickly:quick happily:happili fluently:fluentli hopelessly:hopeless
    formative:format demonstrative:demonstr electrical:electr goodness:good replacement:replac agreement:agreement
    adoption:adopt opinion:opinion released:releas rate:rate cease:ceas controlling:control roll:roll
    generously:generous generate:generat communism:communism communication:communic arsenal:arsenal university:univers
"""

SUFFIX_STEPS = [
    """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate ator:ate alism:al
    aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive biliti:ble bli:ble ogi:og fulli:ful
    lessli:less li:""",
    "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:",
    "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ism: ate: iti: ous: ive: ize: ion:",
]
VOWELS = set("aeiouy")


def pairs(listing):
    return dict(pair.split(":") for pair in listing.split())


def collect_stems(spark, words):
    return dict(
        rows(
            spark.createDataFrame([(word,) for word in words], "word string").select(
                "word", stem("word")
            )
        )
    )


def reference_stem(word):
    """Apply the published Porter2 steps without regexes. Assumes at least three letters and no exceptional forms."""
    for i, letter in enumerate(word):
        if letter == "y" and (i == 0 or word[i - 1] in VOWELS):
            word = f"{word[:i]}Y{word[i + 1 :]}"

    def find_region_start(start):
        boundaries = (
            i + 1
            for i in range(start + 1, len(word))
            if word[i - 1] in VOWELS and word[i] not in VOWELS
        )
        return next(boundaries, len(word))

    def ends_in_short_syllable(part):
        cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in part)
        return (
            cv_pattern == "vc" or cv_pattern.endswith("cvc") and part[-1] not in "wxY"
        )

    def split_longest_suffix(suffixes):
        suffix = max(
            (suffix for suffix in suffixes if word.endswith(suffix)),
            key=len,
            default="",
        )
        return word[: len(word) - len(suffix)], suffix

    r1 = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        find_region_start(0),
    )
    r2 = find_region_start(r1)
    base, suffix = split_longest_suffix("sses ied ies us ss s".split())
    if suffix in ("sses", "ied", "ies"):
        word = base + ("ss" if suffix == "sses" else "i" if len(base) > 1 else "ie")
    elif suffix == "s" and VOWELS & set(base[:-1]):
        word = base
    base, suffix = split_longest_suffix("eed eedly ed edly ing ingly".split())
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and VOWELS & set(base):
        if base[-2:] in "bb dd ff gg mm nn pp rr tt".split():
            word = base[:-1]
        else:
            word = base + "e" * (
                base[-2:] in ("at", "bl", "iz")
                or len(base) <= r1
                and ends_in_short_syllable(base)
            )
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"
    for replacements, region_start in zip(map(pairs, SUFFIX_STEPS), (r1, r1, r2)):
        base, suffix = split_longest_suffix(replacements)
        if suffix and len(base) >= (r2 if suffix == "ative" else region_start):
            if base[-1] in {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}.get(
                suffix, base[-1]
            ):
                word = base + replacements[suffix]
    drop_final_e = word[-1] == "e" and (
        len(word) > r2 or len(word) > r1 and not ends_in_short_syllable(word[:-1])
    )
    return (
        word[:-1] if drop_final_e or word.endswith("ll") and len(word) > r2 else word
    ).lower()


def test_stem_matches_known_examples(spark):
    expected = {
        **pairs(EXPECTED_STEMS),
        "": "",
        None: None,
        "ab" * 20_000 + "ing": "ab" * 20_000,
    }
    assert collect_stems(spark, expected) == expected


def test_stem_matches_reference_on_random_suffix_combinations(spark):
    rng = random.Random(0)
    suffixes = [suffix for step in SUFFIX_STEPS for suffix in pairs(step)]
    suffixes += [suffix[:-1] + "y" for suffix in suffixes if suffix.endswith("i")]
    suffixes += (
        "s sses ies ied us eed eedly ed edly ing ingly y e ll at bl iz tt".split() * 3
    )
    bases = [
        rng.choice(["", "", "gener"]) + "".join(rng.choices("aeyybltswx", k=n % 5))
        for n in range(8000)
    ]
    words = {
        word
        for base in bases
        if len(word := base + "".join(rng.sample(suffixes, rng.randint(1, 3)))) > 2
    }
    words -= pairs(EXPECTED_STEMS).keys()
    assert collect_stems(spark, words) == {word: reference_stem(word) for word in words}


def test_word_forms_are_grouped_and_counted_by_stem(spark, store_of):
    texts = {
        1: (1, "Fixed, fixes; FIXED @fixing fixes a fix9"),
        2: (1, "fixéd"),
        3: (2, "fix"),
        4: (2, None),
    }
    messages = [
        {"msg_id": n, "repo_id": repo_id, "msg_text": text}
        for n, (repo_id, text) in texts.items()
    ]
    assert rows(word_stems(spark, store_of(messages=messages))) == [
        ("fix", ["fix", "fixed", "fixes"], "fix", 7, 3, 2)
    ]


def test_emotions_and_terms_can_be_counted_by_stem(spark, store_of):
    texts = {1: "Loved it, loving it", 2: "it hopes"}
    store = store_of(
        messages=[
            {"msg_id": n, "repo_id": n, "msg_kind": "issue", "msg_text": texts[n]}
            for n in texts
        ]
    )
    assert rows(emotion_counts(spark, store, stemmed=True), "joy", "anticipation") == [
        (0, 1),
        (2, 0),
    ]
    repeated_terms_df = repo_term_weights(spark, store, stemmed=True).filter(
        "occurrences = 2"
    )
    assert rows(repeated_terms_df, "term") == [("love",), ("love it",)]


def test_each_word_in_sample_messages_is_counted_under_one_stem(spark, small):
    word_counts = Counter()
    messages_by_word = defaultdict(set)
    for msg_id, repo_id, text in (
        connect_duckdb(small)
        .sql("SELECT msg_id, repo_id, msg_text FROM messages")
        .fetchall()
    ):
        for word in map(
            str.lower, re.findall("[A-Za-z]{2,}", re.sub(r"(?a)@\w+", "", text or ""))
        ):
            word_counts[word] += 1
            messages_by_word[word].add((msg_id, repo_id))
    actual = rows(word_stems(spark, small))
    assert sorted(form for _, forms, *_ in actual for form in forms) == sorted(
        word_counts
    )
    for _, forms, *stats in actual:
        message_keys = set().union(*map(messages_by_word.get, forms))
        assert stats == [
            max(forms, key=word_counts.get),
            sum(map(word_counts.get, forms)),
            len(message_keys),
            len({r for _, r in message_keys}),
        ]
