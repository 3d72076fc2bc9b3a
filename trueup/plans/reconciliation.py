"""Generic reconciliation of a totals table against its fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.functions.logic import any_of, delta, all_not_null
from trueup.operators.reconcile import prefix_columns
from trueup.operators.totals import ones_column, sum_by_key
from trueup.sources.schemas import Table


@dataclass(frozen=True)
class FieldMapping:
    """Mapping from a key or measure's output name to its fact and totals table columns.

    ``convert`` normalizes both columns so that they can be compared exactly.
    """

    name: str
    in_facts: str
    in_totals: str
    convert: Callable[[Column], Column] = lambda column: column

    def read(self, column: str) -> Column:
        return self.convert(F.col(column)).alias(self.name)


@dataclass(frozen=True)
class Reconciliation:
    """A check that each measure in ``totals`` equals its sum over ``facts`` for the same key.

    Attributes:
        count_name: Name of the output column holding the fact row count per key.
    """

    name: str
    facts: Table
    totals: Table
    keys: Sequence[FieldMapping]
    measures: Sequence[FieldMapping]
    count_name: str = "fact_rows"

    def compare(self, facts: DataFrame, totals: DataFrame) -> DataFrame:
        """Compute live values, stored values and deltas per key in one shuffle, without a join.

        Rows with a null key are dropped, and stored rows with duplicate keys are summed.
        ``drift_status`` is ``new`` if there is no stored row, ``emptied`` if there are no facts,
        and otherwise ``drifted`` or ``equal``. Deltas are stored minus live, treating null as 0.
        """
        keys = _field_names(self.keys)
        measures = _field_names(self.measures)
        fields = [*self.keys, *self.measures]
        live = facts.select(
            *(field.read(field.in_facts) for field in fields), ones_column("_facts")
        )
        stored = totals.select(
            *(field.read(field.in_totals) for field in fields), ones_column("_stored")
        )
        deltas = {name: delta(f"stored_{name}", f"live_{name}") for name in measures}
        status = (
            F.when(F.isnull("_stored"), "new")
            .when(F.isnull("_facts"), "emptied")
            .when(any_of(difference != 0 for difference in deltas.values()), "drifted")
            .otherwise("equal")
        )
        return (
            sum_by_key(
                keys,
                prefix_columns(live, "live", measures),
                prefix_columns(stored, "stored", measures),
            )
            .filter(all_not_null(*keys))
            .select(
                *keys,
                F.zeroifnull("_facts").alias(self.count_name),
                *(f"{side}_{name}" for name in measures for side in ("live", "stored")),
                *(
                    difference.alias(f"delta_{name}")
                    for name, difference in deltas.items()
                ),
                status.alias("drift_status"),
            )
        )

    def corrected(self, comparison: DataFrame) -> DataFrame:
        """Return the corrected totals, adding new keys and zeroing those without facts."""
        is_emptied = F.col("drift_status") == "emptied"
        measure_cols = (
            F.when(is_emptied, 0).otherwise(F.col(f"live_{name}")).alias(name)
            for name in _field_names(self.measures)
        )
        return comparison.select(*_field_names(self.keys), *measure_cols)


def _field_names(fields: Sequence[FieldMapping]) -> list[str]:
    return [field.name for field in fields]
