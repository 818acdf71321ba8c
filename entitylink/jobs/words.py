"""Token-based entity resolution jobs, and other candidate generation and comparison methods that need no blocking rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.columns import pair_columns
from entitylink.functions.similarity import jaccard, shared_count
from entitylink.functions.text import clean_text, extract_last_names
from entitylink.jobs.inputs import (
    KEY,
    PAIR_KEYS,
    load_linkage_settings,
    resolve_output_folder,
    table,
)
from entitylink.jobs.publications import citations, load_clerical_labels
from entitylink.jobs.registry import job
from entitylink.jobs.store_records import STORE_FIELDS, clean_store_records
from entitylink.operators.blocking import (
    generate_pairs_by_rules,
    join_records_to_pairs,
    sorted_neighbours,
)
from entitylink.operators.evaluation import count_candidates
from entitylink.operators.features import (
    Field,
    pair_features,
    prepare_records,
    register_comparator,
)
from entitylink.operators.pair_counts import count_agreements
from entitylink.operators.records import replace_blanks_with_null, clean_records
from entitylink.operators.rules import Rule
from entitylink.operators.similar_text import find_similar_texts
from entitylink.operators.token_blocking import (
    prune_edges_by_mean_weight,
    count_co_occurrences,
    build_rare_term_blocks,
    build_term_sets,
    top_neighbours,
    compute_edge_weights,
)
from entitylink.plans.token_resolution import (
    MAX_BLOCK_SIZE,
    link_by_terms,
    recall_by_budget,
    resolve_block_by_block,
    resolve_by_terms,
    resolve_progressively,
)
from entitylink.runtime import (
    map_concurrently,
    materialize,
    create_small_dataframe,
    stored,
)
from entitylink.sources.tables import write_csv

PUBLICATION_FIELDS = ["venue", "pub_year", "title", "authors"]
NUM_NEIGHBOURS = 5


@job
def token_blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication pairs that share a rare token in any column, weighted by their shared blocks."""
    return compute_edge_weights(
        _build_publication_blocks(spark, data_dir)
    ).withColumnsRenamed(PAIR_KEYS)


@job
def meta_blocking_mean_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token-blocking pairs that share at least the mean number of blocks."""
    pairs = materialize(
        count_co_occurrences(_build_publication_blocks(spark, data_dir))
    )
    return prune_edges_by_mean_weight(pairs).withColumnsRenamed(PAIR_KEYS)


@job
def meta_blocking_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token-blocking pairs that rank in the top five by weight for either record."""
    pairs = compute_edge_weights(_build_publication_blocks(spark, data_dir))
    return top_neighbours(pairs, NUM_NEIGHBOURS).withColumnsRenamed(PAIR_KEYS)


@job
def sorted_neighbourhood_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication pairs at most five positions apart when sorted by cleaned title."""
    return _find_title_neighbours(spark, data_dir).withColumnsRenamed(PAIR_KEYS)


@job
def schema_agnostic_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster publications as bags of words, ignoring each token's source column, and write the clusters as CSV."""
    clusters = resolve_by_terms(
        _extract_paper_terms(table(spark, data_dir, "publications")), prune=True
    )
    return _write_result(clusters.withColumnRenamed("id", KEY), output, "clusters")


@job
def schema_based_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster store listings by the tokens they share within the same column, and write the clusters as CSV."""
    terms = build_term_sets(
        clean_store_records(spark, data_dir), KEY, STORE_FIELDS, per_column=True
    )
    return _write_result(
        resolve_by_terms(terms, prune=False).withColumnRenamed("id", KEY),
        output,
        "clusters",
    )


@job
def progressive_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the most promising pairs first, with a budget of one per publication, and write the cumulative matches."""
    terms = _extract_paper_terms(table(spark, data_dir, "publications"))
    return _write_result(
        resolve_progressively(terms, terms.count()).withColumnsRenamed(PAIR_KEYS),
        output,
        "comparisons",
    )


@job
def progressive_recall_by_budget(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budgets: Sequence[int] = (1, 2, 5, 10, 20),
) -> DataFrame:
    """Compare publications in order of their rarest shared token, write the pairs, and report recall per budget."""
    terms = _extract_paper_terms(table(spark, data_dir, "publications"))
    num_records = terms.count()
    comparisons = resolve_block_by_block(terms, max(budgets) * num_records)
    write_csv(
        comparisons.withColumnsRenamed(PAIR_KEYS),
        f"{resolve_output_folder(spark, output)}/comparisons",
    )
    labelled = join_records_to_pairs(
        load_clerical_labels(spark, data_dir).filter("is_match"),
        terms.select("id"),
        "id",
    )
    report = recall_by_budget(
        comparisons,
        [budget * num_records for budget in budgets],
        stored(labelled.select(*PAIR_KEYS)),
    )
    budget_col = F.get(F.lit(list(budgets)), "number").alias("budget_per_record")
    metric_cols = "matches_found", "labelled_compared", "labelled_found", "pair_recall"
    return report.select(
        budget_col, "comparisons", F.col("last_term").alias("last_token"), *metric_cols
    )


@job
def token_link_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each citation to the publication with the highest token similarity, if any is similar enough."""
    sources = [citations(spark, data_dir), table(spark, data_dir, "publications")]
    links = link_by_terms(*map_concurrently(spark, _extract_paper_terms, sources))
    return links.toDF("citation_id", "publication_id", "similarity")


@job
def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five blocking methods by pair completeness and reduction ratio."""
    settings = load_linkage_settings(spark, "publication_linkage")
    papers = replace_blanks_with_null(
        table(spark, data_dir, "publications"), settings.columns
    )
    matches_any_rule = F.expr(" OR ".join(rule.sql for rule in settings.rules)).alias(
        "by_rules"
    )
    labelled = join_records_to_pairs(
        load_clerical_labels(spark, data_dir).filter("is_match"), papers, KEY
    )
    matches = materialize(labelled.select(*PAIR_KEYS, matches_any_rule))
    num_matches, num_rule_matches = matches.selectExpr(
        "count(*)", "count_if(by_rules)"
    ).first()
    num_rule_pairs = sum(
        count for _, count in count_agreements(papers, [], settings.rules)
    )

    token_pairs = materialize(
        compute_edge_weights(_build_publication_blocks(spark, data_dir))
    )
    pairs_by_method = {
        "tokens": token_pairs,
        "mean_weight": prune_edges_by_mean_weight(token_pairs),
        "top_neighbours": top_neighbours(token_pairs, NUM_NEIGHBOURS),
        "sorted": _find_title_neighbours(spark, data_dir),
    }
    counts = {
        "rules": (num_rule_pairs, num_rule_matches),
        **count_candidates(pairs_by_method, matches),
    }
    num_records = papers.count()
    rows = [(method, *method_counts) for method, method_counts in counts.items()]
    return create_small_dataframe(
        spark, rows, "method string, candidate_pairs bigint, matches_kept bigint"
    ).selectExpr(
        "*",
        f"try_divide(matches_kept, {num_matches}) AS pair_completeness",
        f"1 - try_divide(candidate_pairs, {num_records * (num_records - 1) // 2}D) AS reduction_ratio",
    )


@job
def approx_similar_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.94
) -> DataFrame:
    """Find near-duplicate titles across all venues and years. The search is approximate and may miss a few pairs."""
    titles = table(spark, data_dir, "publications").select(
        clean_text(F.col("title")).alias("text")
    )
    return find_similar_texts(titles, threshold).toDF(
        "title_l", "title_r", "similarity"
    )


@job
def custom_author_comparator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-name overlap between papers with the same venue and year, as an example of a custom comparator."""
    register_comparator(
        "FamilyNames",
        {"shared": shared_count, "overlap": jaccard},
        prepare=lambda text: extract_last_names(clean_text(text)),
    )
    fields = [Field("authors", "FamilyNames")]
    rule = Rule.on("venue", "pub_year")
    papers = replace_blanks_with_null(
        table(spark, data_dir, "publications").drop("title"), rule.columns
    )
    pairs = generate_pairs_by_rules(
        materialize(prepare_records(papers, KEY, fields).drop("authors")), KEY, [rule]
    )
    features = pair_features(fields, zero_if_missing=False)
    feature_cols = features["authors_shared"].alias("shared_authors"), features[
        "authors_overlap"
    ].alias("author_overlap")
    return pairs.select(*pair_columns(KEY), *feature_cols)


def _extract_paper_terms(papers: DataFrame) -> DataFrame:
    return build_term_sets(
        clean_records(papers, PUBLICATION_FIELDS), KEY, PUBLICATION_FIELDS
    )


def _build_publication_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rare_term_blocks(
        _extract_paper_terms(table(spark, data_dir, "publications")), MAX_BLOCK_SIZE
    )


def _find_title_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_neighbours(
        clean_records(table(spark, data_dir, "publications"), ["title"]),
        KEY,
        "title",
        NUM_NEIGHBOURS,
    )


def _write_result(result: DataFrame, output: str | None, name: str) -> DataFrame:
    result = materialize(result)
    write_csv(result, f"{resolve_output_folder(result.sparkSession, output)}/{name}")
    return result
