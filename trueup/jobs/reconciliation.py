"""Generic reconciliation job for tables outside the asset store."""

from pyspark.sql import DataFrame, SparkSession

from trueup.functions.money import cents
from trueup.jobs.runner import Job, Run
from trueup.options import DEFAULT_OPTIONS, Options
from trueup.plans.reconciliation import FieldMapping, Reconciliation
from trueup.sources.schemas import ORDER_LINES, ORDERS
from trueup.sources.store import Transaction

ORDER_TOTALS = Reconciliation(
    name="order_totals_reconciliation",
    facts=ORDER_LINES,
    totals=ORDERS,
    keys=[FieldMapping("order_key", "l_orderkey", "o_orderkey")],
    measures=[FieldMapping("cents", "l_extendedprice", "o_totalprice", cents)],
    count_name="line_count",
)


def reconcile(
    spec: Reconciliation,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Commit the comparison report and corrected totals for ``spec``, and return the report."""

    def build(
        draft: Transaction, _: Options, facts_df: DataFrame, totals_df: DataFrame
    ) -> None:
        draft.write(report=spec.compare(facts_df, totals_df))
        draft.write(corrected_totals=spec.corrected(draft.read("report")))

    job = Job(spec.name, (spec.facts, spec.totals), build)
    return Run(spark, input_dir, output_dir, options).execute(job).read("report")


def order_totals_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Compare each order's stored price with the sum of its line items, in integer cents."""
    return reconcile(ORDER_TOTALS, spark, input_dir, output_dir, options)
