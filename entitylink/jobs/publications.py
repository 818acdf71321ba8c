"""Jobs that deduplicate and link two bibliographies using unsupervised, rule-based or supervised matching."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylink.functions.scores import round_score
from entitylink.jobs.inputs import (
    KEY,
    PAIR_KEYS,
    load_linkage_settings,
    resolve_output_folder,
    table,
)
from entitylink.jobs.registry import job
from entitylink.operators.blocking import join_records_to_pairs
from entitylink.operators.clusters import renumber_clusters, with_cluster_size
from entitylink.operators.comparisons import Comparison
from entitylink.operators.copies import limit_copies
from entitylink.operators.evaluation import threshold_curve
from entitylink.operators.features import Field
from entitylink.operators.labels import resolve_clerical_scores
from entitylink.operators.ordering import top_rows
from entitylink.operators.records import replace_blanks_with_null
from entitylink.operators.rules import Rule
from entitylink.operators.skew import lookup
from entitylink.plans.probabilistic import (
    LINK_ONLY,
    SOURCE_TAGS,
    FittedLinkage,
    LinkageSettings,
    ProbabilisticLinker,
)
from entitylink.plans.similarity_rule import SimilarityRule
from entitylink.plans.supervised import Deduplication, clean_fields
from entitylink.plans.training import load_or_train
from entitylink.runtime import materialize
from entitylink.sources.files import write_json
from entitylink.sources.tables import write_csv

PAPER_MATCH_RULE = SimilarityRule(
    equal=("venue", "pub_year"), similar="title", threshold=0.80
)
MATCHER_FIELDS = [Field("venue", "String"), Field("title", "String", has_missing=True)]


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the citations table (the second bibliography) and drop duplicate rows."""
    return table(spark, data_dir, "citations").distinct()


def prepare_rule_input(papers: DataFrame) -> DataFrame:
    """Prepare papers for `PAPER_MATCH_RULE` by lowercasing titles and replacing blank strings with null."""
    return replace_blanks_with_null(
        papers.withColumn("title", F.lower("title")), PAPER_MATCH_RULE.columns
    )


def load_clerical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one clerical score per labelled publication pair. Ids are not validated here."""
    judgements = table(spark, data_dir, "publication_labels").toDF(
        "id_l", "id_r", "clerical_match_score"
    )
    return resolve_clerical_scores(judgements)


@job
def probabilistic_dedupe_publications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Score pairs that share a venue and either a year or a title with an unsupervised model, and write them as CSV."""
    settings = load_linkage_settings(spark, "publication_linkage", settings_file)
    linker = ProbabilisticLinker(settings, table(spark, data_dir, "publications"))
    scored = linker.as_result(linker.scored_pairs())
    write_csv(scored, f"{resolve_output_folder(spark, output)}/scored_pairs")
    return scored


@job
def strongest_publication_pairs(
    spark: SparkSession, data_dir: str, size: int = 40
) -> DataFrame:
    """Return the top `size` pairs by match weight, with titles and authors for manual review."""
    settings = load_linkage_settings(spark, "publication_linkage")
    papers = table(spark, data_dir, "publications")
    linker = ProbabilisticLinker(settings, papers)
    top_papers = papers.join(linker.strongest_records(size).toDF(KEY), KEY, "left_semi")
    candidate_papers = limit_copies(top_papers, KEY, settings.columns, size + 1)
    display_settings = replace(settings, shown=("title", "authors"))
    scored = ProbabilisticLinker(
        display_settings, candidate_papers, fitted=linker.fitted
    ).scored_pairs()
    top_pairs = top_rows(
        scored,
        [round_score(F.col("match_weight")).desc(), *PAIR_KEYS],
        size,
        "pair_rank",
    )
    display_columns = [
        "title_l",
        "title_r",
        "authors_l",
        "authors_r",
        "match_weight",
        "match_probability",
    ]
    return top_pairs.select(
        "pair_rank", *PAIR_KEYS, *display_columns
    ).withColumnsRenamed(PAIR_KEYS)


@job
def unblocked_linkage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all pairs without blocking and score each agreement pattern. Pairs are counted, not generated."""
    comparisons = tuple(map(Comparison, ["title", "pub_year", "venue"]))
    linker = ProbabilisticLinker(
        LinkageSettings(KEY, (Rule(),), comparisons),
        table(spark, data_dir, "publications"),
    )
    return linker.model.score(linker.patterns())


@job
def unblocked_fuzzy_dedupe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings_file: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Find likely duplicates without blocking, using fuzzy title matching, with pair counts per agreement pattern."""
    settings = load_linkage_settings(spark, "unblocked_linkage", settings_file)
    linker = ProbabilisticLinker(settings, table(spark, data_dir, "publications"))
    return _find_matches_without_blocking(spark, linker, output, threshold)


@job
def unblocked_fuzzy_link(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings_file: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Find likely publication-citation links without blocking, using fuzzy title and author matching."""
    settings = load_linkage_settings(spark, "unblocked_citation_linkage", settings_file)
    linker = ProbabilisticLinker(
        settings, table(spark, data_dir, "publications"), citations(spark, data_dir)
    )
    return _find_matches_without_blocking(spark, linker, output, threshold)


@job
def link_and_dedupe_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs within and across both bibliographies with a single model."""
    linker = _build_bibliography_linker(spark, data_dir)
    return linker.as_result(linker.scored_pairs())


@job
def cross_source_entities(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Assign a shared entity key to records of both bibliographies, with each entity's record count per source."""
    members = materialize(
        _build_bibliography_linker(spark, data_dir).clusters({"entity": threshold})
    )
    count_columns = "publication_count", "citation_count"
    count_exprs = [
        F.count_if(F.col("id.source") == tag).alias(name)
        for tag, name in zip(SOURCE_TAGS, count_columns)
    ]
    with_counts = lookup(
        members, members.groupBy("entity").agg(*count_exprs), ["entity"]
    )
    return with_counts.select("id.*", "entity.*", *count_columns).toDF(
        "source_dataset", KEY, "entity_source", "entity_id", *count_columns
    )


@job
def score_citations_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Link citations to publications with the model saved in `model`, fitting it on publications first if missing."""
    model_path = f"{resolve_output_folder(spark, output)}/model"
    settings = load_linkage_settings(spark, "publication_linkage")
    papers = table(spark, data_dir, "publications")
    fitted = FittedLinkage.load(spark, model_path)
    if fitted is None:
        ProbabilisticLinker(settings, papers).fitted.save(spark, model_path)
        fitted = FittedLinkage.load(spark, model_path)
    link_settings = replace(settings, link_type=LINK_ONLY)
    linker = ProbabilisticLinker(
        link_settings, citations(spark, data_dir), papers, fitted=fitted
    )
    return linker.scored_pairs(threshold).selectExpr(
        "id_l.key AS citation_id",
        "id_r.key AS publication_id",
        "gamma_title",
        "match_weight",
        "match_probability",
    )


@job
def publication_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clerical labels with the unsupervised model's match probability, or 0 for pairs missed by blocking."""
    linker = ProbabilisticLinker(
        load_linkage_settings(spark, "publication_linkage"),
        table(spark, data_dir, "publications"),
    )
    scored = linker.score_named_pairs(
        load_clerical_labels(spark, data_dir)
    ).withColumnsRenamed(PAIR_KEYS)
    return scored.selectExpr(
        *PAIR_KEYS.values(),
        "clerical_match_score",
        "is_match",
        "match_key IS NOT NULL AS found_by_blocking",
        "IF(match_key IS NULL, 0D, match_probability) AS match_probability",
    )


@job
def publication_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the unsupervised model against the clerical labels."""
    curve = threshold_curve(
        publication_label_scores(spark, data_dir).withColumnRenamed(
            "match_probability", "score"
        )
    )
    return curve.drop("missed", "pair_precision").withColumnRenamed(
        "pair_recall", "true_positive_rate"
    )


@job
def rule_dedupe_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster publications with a deterministic rule: same venue, same year and similar title."""
    members = PAPER_MATCH_RULE.clusters(
        prepare_rule_input(table(spark, data_dir, "publications")), KEY
    )
    return with_cluster_size(members).withColumnRenamed("id", KEY)


@job
def supervised_dedupe_publications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on clerical labels or reload `model`, and write every publication with its cluster and confidence."""
    output = resolve_output_folder(spark, output)
    papers = table(spark, data_dir, "publications")
    records = clean_fields(papers, KEY, MATCHER_FIELDS)

    def read_labels() -> DataFrame:
        labels = load_clerical_labels(spark, data_dir).selectExpr(
            *PAIR_KEYS, "int(is_match) AS label"
        )
        return join_records_to_pairs(labels, records, KEY)

    matcher = load_or_train(f"{output}/model", read_labels, MATCHER_FIELDS, [records])
    deduplication = Deduplication(records, KEY, matcher)
    members = deduplication.refined(
        deduplication.best_threshold(recall_weight=2), confidence=True
    )
    renumbered = renumber_clusters(members, singles="zero")
    clusters = renumbered.selectExpr(
        f"id AS {KEY}", "cluster_id", "round(confidence_score, 2) AS confidence_score"
    )
    result = materialize(papers.join(clusters, KEY))
    write_csv(result, f"{output}/clusters")
    return result


def _build_bibliography_linker(
    spark: SparkSession, data_dir: str
) -> ProbabilisticLinker:
    settings = load_linkage_settings(spark, "bibliography_linkage")
    return ProbabilisticLinker(
        settings, table(spark, data_dir, "publications"), citations(spark, data_dir)
    )


def _find_matches_without_blocking(
    spark: SparkSession,
    linker: ProbabilisticLinker,
    output: str | None,
    threshold: float,
) -> DataFrame:
    summary = {
        "pairs_scored": sum(linker.pattern_counts.values()),
        "match_share": linker.model.match_share,
    }
    write_json(spark, f"{resolve_output_folder(spark, output)}/summary.json", summary)
    gamma_columns = [comparison.gamma for comparison in linker.settings.comparisons]
    patterns = F.broadcast(linker.patterns())
    matches = linker.as_result(linker.scored_pairs(threshold))
    with_counts = matches.join(
        patterns.withColumnRenamed("pair_count", "pattern_pairs"), gamma_columns
    )
    return with_counts.select(
        *PAIR_KEYS.values(),
        *gamma_columns,
        "pattern_pairs",
        "match_weight",
        "match_probability",
    )
