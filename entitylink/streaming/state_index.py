"""A keyed record index in Spark's state store, for streams whose state updates depend on their own output.

A stateful query cannot feed its output back into its own state. The state therefore belongs to a second query: an
update-mode aggregation over a request table. It emits only the keys a request touches, so it acts as a lookup without
a table scan.

Each key's records are stored in pages of bounded size, and the first page tracks the total record count. A key that
becomes hot at any point is thus distributed across all tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from entitylink.operators.skew import lookup
from entitylink.runtime import stored
from entitylink.streaming.state import BatchTable

RECORDS_PER_PAGE = 200
POLLING_INTERVAL = "50 milliseconds"
# Request phases within a step, in execution order.
_REQUEST_PHASES = _FIRST_PAGES, _FURTHER_PAGES, _ADDITIONS = range(3)


class StateIndex:
    """An index of (`key`, `record`) entries with the given schema. Must be used as a context manager.

    Operations run in steps with increasing numbers: one `get` followed by one `add`. Retrying the last step after a
    restart is idempotent: it returns the same result and adds no duplicates.
    """

    def __init__(self, spark: SparkSession, location: str, entries: StructType):
        self._requests = BatchTable(spark, f"{location}/requests")
        self._answers = BatchTable(spark, f"{location}/answers")
        self._schema = StructType(
            [*entries, *StructType.fromDDL("page long, size long, request long")]
        )

    def __enter__(self) -> "StateIndex":
        agg_exprs = (
            "collect_list(record) AS records",
            "max(size) AS size",
            "max(request) AS request",
        )
        pages = (
            self._requests.as_stream(self._schema)
            .groupBy("key", "page")
            .agg(*map(F.expr, agg_exprs))
        )
        self._query = self._answers.follow(
            pages,
            _filter_requested_pages,
            POLLING_INTERVAL,
            lambda _: self._requests.numbers()[-1],
        )
        return self

    def __exit__(self, *_) -> None:
        try:
            self._query.processAllAvailable()
        finally:
            self._query.stop()

    def get(self, step: int, keys_df: DataFrame) -> DataFrame:
        """Look up the entries for each `key` in `keys_df`, which may contain duplicates."""
        pages = self._ask(step, _FIRST_PAGES, keys_df.selectExpr("key", "0L AS page"))
        multi_page_df = pages.filter(F.col("size") > RECORDS_PER_PAGE)
        if not multi_page_df.isEmpty():
            overflow_df = multi_page_df.selectExpr(
                "key",
                f"explode(sequence(1, (size - 1) DIV {RECORDS_PER_PAGE})) AS page",
            )
            pages = pages.union(self._ask(step, _FURTHER_PAGES, overflow_df))
        return pages.selectExpr("key", "explode(records) AS record")

    def add(self, step: int, entries: DataFrame) -> None:
        """Insert `entries`, which is evaluated twice. Each key must be new or have been looked up in this step."""
        counts_df = entries.selectExpr("key", "0L AS held", "1L AS count")
        if (request_id := _number(step, _FIRST_PAGES)) in self._answers.numbers():
            counts_df = counts_df.union(
                self._answers.batch(request_id).selectExpr("key", "size", "0L")
            )
        sizes_df = stored(
            counts_df.groupBy("key")
            .sum("held", "count")
            .toDF(*counts_df.columns)
            .filter("count > 0")
        )
        # Assign pages by hash instead of rank, so no single task has to process all new records for a hot key.
        page_expr = f"(held + pmod(xxhash64(to_json(record)), count)) DIV {RECORDS_PER_PAGE} AS page"
        paged_df = lookup(entries, sizes_df, ["key"], demand=sizes_df).selectExpr(
            "key", "record", page_expr
        )
        totals_df = sizes_df.selectExpr("key", "0L AS page", "held + count AS size")
        self._send(
            _number(step, _ADDITIONS),
            paged_df.unionByName(totals_df, allowMissingColumns=True),
        )

    def _ask(self, step: int, phase: int, pages: DataFrame) -> DataFrame:
        self._send(request_id := _number(step, phase), pages)
        self._query.processAllAvailable()
        return self._answers.batch(request_id)

    def _send(self, request_id: int, request: DataFrame) -> None:
        """Submit a request once earlier ones are processed, so that each gets its own micro-batch."""
        self._query.processAllAvailable()
        self._requests.add(
            request_id, request.withColumn("request", F.lit(request_id).cast("long"))
        )


def _number(step: int, phase: int) -> int:
    return step * len(_REQUEST_PHASES) + phase


def _filter_requested_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(
        f"request % {len(_REQUEST_PHASES)} <> {_ADDITIONS} AND (size > 0 OR page > 0)"
    )
