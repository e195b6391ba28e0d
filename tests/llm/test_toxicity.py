"""Tests for toxicity scoring: obfuscation, exception phrases, and learned lexicons on unseen text.

The insults and their obfuscated spellings in this module are synthetic test data.
"""

import pytest

from kerbstone.llm.folding import folded_words
from kerbstone.llm.queries import read_table, toxicity_scores
from kerbstone.llm.toxicity import PRIOR_WORDS, Lexicon, learn_lexicon, score_toxicity
from tests.comparing import rows_of
from tests.llm.corpus import collect_by_id, documents, random_text

LEXICON = Lexicon({"loser": 1, "trash": 0.5, "idiot*": 2, "idiots": 3, "shut up": 4})


def lexicon_weight(text):
    return LEXICON.density(text) * (len(folded_words(text)) + PRIOR_WORDS)


@pytest.mark.parametrize(
    "disguise",
    [
        *("LOSERS", "l0s3r5", "1osers", "lo$er$"),
        "los\N{COMBINING LONG STROKE OVERLAY}ers",
        "l\N{CYRILLIC SMALL LETTER O}s\N{GREEK SMALL LETTER EPSILON}rs",
        "lo\N{ZERO WIDTH SPACE}sers",
        "\N{FULLWIDTH LATIN SMALL LETTER L}osers",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert folded_words(f"@{disguise}!! 455 losers$$$") == folded_words("losers losers")


def test_preserves_composed_and_decomposed_accents():
    assert folded_words("E\N{COMBINING ACUTE ACCENT}TÉ") == ["été"]


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("closer losers", 0),
        ("loser, loser", 2),
        ("idiotic", 2),
        ("idiots", 3),
        ("Shut\n  up!", 4),
        ("a trash can", 0),
        ("trash trash can tr@sh cannot", 1),
    ],
)
def test_terms_match_whole_words_outside_exceptions(text, weight):
    assert lexicon_weight(text) == pytest.approx(weight)


def test_scores_decrease_with_length_and_cover_full_text(spark):
    filler = random_text(20_000, 0)
    docs = documents(
        spark, None, "", "you loser", f"{filler} loser", filler + " loser" * 500
    )
    scored = score_toxicity(docs, LEXICON)
    assert collect_by_id(scored, "predicted") == {0: 0, 1: 0, 2: 1, 3: 0, 4: 1}
    scores = collect_by_id(scored, "score")
    assert 0 == scores[0] == scores[1] < scores[3] < scores[2] < 1


def test_learns_stems_without_overfitting_to_duplicate_documents(spark):
    toxic = [
        f"{random_text(30, n)} zork{'aeiou'[n % 5]}{'xyz'[n % 3]}" for n in range(15)
    ]
    toxic += [toxic[0]] * 40
    docs = documents(spark, *toxic, *(random_text(30, -n) for n in range(100, 200)))
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) AS toxic")
    lexicon = learn_lexicon(docs, labels)
    unseen = documents(spark, f"{random_text(30, 999)} Z0rkish", random_text(30, 0))
    assert rows_of(score_toxicity(unseen, lexicon), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
    ]
    assert learn_lexicon(docs, labels.filter("toxic = 0"), LEXICON) == LEXICON
    assert learn_lexicon(docs, labels, LEXICON, max_examples=1) == LEXICON


def test_held_out_f1_meets_threshold(spark, sample_tables):
    held_out = toxicity_scores(spark, sample_tables).filter("held_out")
    labeled = held_out.join(read_table(spark, sample_tables, "labels"), "doc_id")
    f1 = "2 * sum(toxic * predicted) / sum(toxic + predicted)"
    assert labeled.selectExpr(f1).first()[0] >= 0.85
