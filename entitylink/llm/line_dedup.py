"""Line-level deduplication: remove runs of lines seen earlier in the corpus, using only built-in Spark functions.

Each document is treated as a sequence of line ids. A unique line cannot be part of a repeat, so only the segments
between unique lines are added to the suffix array. Its longest common prefix (LCP) intervals give, for each line, the
longest run starting there that also starts earlier, and the first occurrence of that run. Maximal runs, which are not
contained in any other run, are removed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entitylink.functions.columns import prevent_pushdown
from entitylink.llm.corpus import with_row_keys, text_or_empty
from entitylink.llm.prefix_doubling import find_earlier_matches, build_rank_tables
from entitylink.operators.ordering import with_running_totals
from entitylink.operators.skew import lookup
from entitylink.runtime import stored

WHITESPACE = " \t\r\n"
# Matches a line feed followed by a non-blank line, so blank lines stay attached to the preceding line.
LINE_BREAK_PATTERN = r"\n(?=[ \t\r]*[^ \t\r\n])"


def repeated_line_runs(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Remove every run of lines that also starts earlier in the corpus, regardless of its length or frequency.

    A run is one or more consecutive whole lines of a document. Leading and trailing whitespace is ignored, and blank
    lines are kept or removed with the preceding line. Runs are matched against the original input, so the first
    occurrence is always kept. Among duplicate rows, the first keeps its lines. Null or empty text is returned as empty.

    Set `min_chars` to keep runs with fewer characters than that, including line feeds. A short line is then removed
    only as part of a longer repeated run.

    Returns, for each document, `doc_id`, `n_removed` (the number of lines removed), the removed `runs` and the
    remaining `text`. Each run has a zero-based `first_line`, `n_lines`, and the `source_id` and `source_line` of its
    first occurrence. Runs are maximal: extended by a line at either end, they would have no earlier occurrence. Runs
    from different sources may be adjacent or overlap.
    """
    return _deduplicate_rows(with_row_keys(docs), min_chars).select(
        "doc_id", "n_removed", "runs", "text"
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return `docs` with text deduplicated as in `repeated_line_runs`, dropping documents that lose all their lines."""
    rows = _deduplicate_rows(with_row_keys(docs), min_chars).filter("NOT emptied")
    updated_doc = F.col("doc").withField("text", F.col("text"))
    return rows.select(
        F.when(F.col("n_removed") > 0, updated_doc).otherwise(F.col("doc")).alias("doc")
    ).select("doc.*")


def _deduplicate_rows(rows: DataFrame, min_chars: int) -> DataFrame:
    return _remove_runs(
        rows,
        _collect_maximal_runs(
            find_earlier_matches(build_rank_tables(_build_line_suffixes(rows)))
        ),
        min_chars,
    )


def _build_line_suffixes(rows: DataFrame) -> DataFrame:
    """Build one suffix per repeated line, ranked by the line's digest and extending to the `end` of its segment."""
    exploded = rows.select(
        "key",
        "doc_id",
        F.posexplode(F.split("text", LINE_BREAK_PATTERN)).alias("line", "content"),
    )
    trimmed = exploded.withColumn(
        "content", F.btrim("content", F.lit(WHITESPACE))
    ).filter("line > 0 OR content <> ''")
    lines = stored(
        trimmed.selectExpr("key", "line", "doc_id", "unhex(md5(content)) AS digest")
    )
    counts = stored(lines.groupBy("digest").count().filter("count > 1"))
    cumulative_counts = with_running_totals(
        counts, ["digest"], {"through": F.col("count")}
    )
    repeated = lookup(lines, cumulative_counts, ["digest"], demand=counts)

    segment_id = F.col("line") - F.row_number().over(
        Window.partitionBy("key").orderBy("line")
    )
    end = F.max("line").over(Window.partitionBy("key", "stretch")) + 1
    segmented = repeated.withColumn("stretch", segment_id).withColumn("end", end)
    return segmented.selectExpr(
        "struct(key, line, doc_id) AS at", "end", "through - count AS rank", "count"
    )


def _collect_maximal_runs(matches: DataFrame) -> DataFrame:
    """Collect the matches that extend past the previous match into a sorted `runs` array for each `key`."""
    end = F.expr("at.line + length")
    is_maximal = end > F.lag(end, 1, 0).over(
        Window.partitionBy("key").orderBy("at.line")
    )
    flagged = matches.withColumn("key", F.col("at.key")).withColumn(
        "is_maximal", is_maximal
    )
    run = "struct(at.line AS first_line, length AS n_lines, source.doc_id AS source_id, source.line AS source_line)"
    return (
        flagged.filter("is_maximal")
        .groupBy("key")
        .agg(F.expr(f"sort_array(collect_list({run})) AS runs"))
    )


def _remove_runs(rows: DataFrame, runs: DataFrame, min_chars: int) -> DataFrame:
    """Remove the runs from each `text`. Only documents that have runs are split into lines again."""
    # `doc` also contains the text, so drop `text` to avoid shuffling it twice.
    joined = (
        rows.drop("text")
        .join(runs, "key", "left")
        .withColumn("text", text_or_empty("doc.text"))
    )
    with_lines = joined.withColumn(
        "lines",
        prevent_pushdown(
            F.when(F.col("runs").isNotNull(), F.split("text", LINE_BREAK_PATTERN))
        ),
    )
    if min_chars:
        # Every line has at least one character, so only the first `min_chars` lines of a run need to be checked.
        run_prefix = (
            f"slice(lines, run.first_line + 1, least(run.n_lines, {min_chars}))"
        )
        chars = f"aggregate({run_prefix}, 0L, (sum, line) -> sum + length(btrim(line, '{WHITESPACE}')) + 1)"
        with_lines = with_lines.withColumn(
            "runs",
            prevent_pushdown(F.expr(f"filter(runs, run -> {chars} >= {min_chars})")),
        )
    start_line = "greatest(run.first_line, get(runs, n - 1).first_line + get(runs, n - 1).n_lines)"
    removed = F.expr(
        f"flatten(transform(runs, (run, n) -> sequence({start_line}, run.first_line + run.n_lines - 1)))"
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    )
    leading_blank = (F.btrim(F.col("lines")[0], F.lit(WHITESPACE)) == "").cast("int")
    n_removed = F.coalesce(F.array_size("removed"), F.lit(0))
    return with_lines.withColumn("removed", removed).select(
        "doc_id",
        "doc",
        n_removed.cast("long").alias("n_removed"),
        F.coalesce("runs", F.array()).alias("runs"),
        F.when(n_removed > 0, F.array_join(remaining_lines, "\n"))
        .otherwise(F.col("text"))
        .alias("text"),
        ((n_removed > 0) & (F.array_size("lines") == n_removed + leading_blank)).alias(
            "emptied"
        ),
    )
