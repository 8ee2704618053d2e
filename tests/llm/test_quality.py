"""Test repetition coverage metrics against brute-force counts."""

from faultcast.llm.quality import QualityRules, evaluate_quality
from faultcast.llm.queries import quality_verdicts
from tests.helpers import get_physical_plan
from tests.llm import plain


def assert_counts(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain.compute_repetition_stats(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_corpus_counts_match_reference_without_shuffle(spark, corpus):
    verdicts_df = quality_verdicts(spark, corpus)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert_counts(
        verdicts_df.collect(),
        {row["doc_id"]: row["text"] for row in plain.read_table(corpus)},
    )


def test_handles_edge_cases_duplicates_and_long_texts(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *plain.EDGE_CASE_TEXTS,
        plain.generate_text(1, 200_000) + plain.generate_text(1, 500),
    ]
    rows = evaluate_quality(plain.create_documents_df(spark, texts)).collect()
    assert_counts(rows, texts)
    assert {row["a.b"] for row in rows} == {"own"}
    assert [row.doc_id for row in rows if row.kept] == [len(texts) - 1]


def test_reports_failed_rule_names(spark):
    line = plain.generate_text(2, 4).replace("\n", " ") + "\n"
    passage = plain.generate_text(3, 30).replace("\n", " ")
    cases = {
        plain.generate_text(4, 50): [],
        plain.generate_text(4, 49): ["too_short"],
        plain.generate_text(5, 100).replace(" ", "### "): ["symbols"],
        passage
        + plain.generate_text(6, 90)
        + passage: ["repeated_5grams", "repeated_7grams", "repeated_10grams"],
        "".join(f"{line}{n}a {n}b {n}c {n}d {n}e\n" for n in range(20)): [
            "repeated_lines"
        ],
    }
    assert {
        row.text: row.failed_rules
        for row in evaluate_quality(
            plain.create_documents_df(spark, list(cases))
        ).collect()
    } == cases


def test_coverage_at_threshold_passes(spark):
    rules = QualityRules(min_words=1, max_line_coverage=0.25)
    assert (
        evaluate_quality(plain.create_documents_df(spark, ["aa\nbb\ncc\naa"]), rules)
        .first()
        .kept
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(plain.create_documents_df(spark, [])).collect() == []
