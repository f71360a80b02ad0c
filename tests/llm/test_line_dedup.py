"""Test line deduplication against a pure Python reference implementation."""

from collections import Counter, defaultdict

from tallybook.llm.line_dedup import dedup_lines, drop_common_lines
from tests.llm import corpus

LICENCE = "Released Under The Licence Of The Example Society"
ACCENTED = "É" * 40


def brute_force(rows: corpus.Rows) -> Counter:
    def normalize(line: str) -> str:
        return corpus.lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 40 and doc_id is not None:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return results


def test_keeps_common_lines_only_in_highest_doc_id(spark, like_a_cluster):
    rows = corpus.edge_case_rows() + [
        *(
            (n, f"{LICENCE}\nown {n}\n\n\t{LICENCE.upper()} \r\n{'s' * 39}\n")
            for n in range(5)
        ),
        *((n, f"{ACCENTED}\n{'é' * 39}") for n in range(10, 15)),
        # Four distinct doc_ids miss the threshold regardless of row count; É is not folded to é.
        *((20 + n % 4, ACCENTED.lower()) for n in range(9)),
        (None, f"{LICENCE}\n{ACCENTED.lower()}"),
        (2, LICENCE),
        (3, "\n".join([LICENCE, "between"] * 20_000)),
    ]
    result_df = dedup_lines(corpus.make_documents(spark, rows))
    assert corpus.row_counts(
        result_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == brute_force(rows)
    assert result_df.filter("n_dropped > 0").count() == 11
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_drop_common_lines_updates_only_text_and_n_chars(spark):
    rows = [(n, f"{LICENCE}\né{n}") for n in range(5)] + [(7, None), (None, LICENCE)]
    docs = corpus.make_documents(spark, rows).selectExpr("*", "-1 AS n_chars")
    deduped_df = drop_common_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert corpus.row_counts(deduped_df, "doc_id", "text", "n_chars", "doc") == Counter(
        [(n, f"é{n}", 2, "given") for n in range(4)]
        + [
            (4, f"{LICENCE}\né4", -1, "given"),
            (7, None, -1, "given"),
            (None, "", 0, "given"),
        ]
    )
