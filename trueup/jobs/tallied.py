"""Build step shared by both recalculations: aggregate the facts, then correct the stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trueup.options import Options
from trueup.sources.store import Transaction


@dataclass(frozen=True)
class AggregatingBuild:
    """A ``Job.build`` callable whose inputs are fact tables followed by the maintained table.

    Attributes:
        tally: ``tally(*facts)`` aggregates the fact tables and depends on no other input.
        recalculate: ``recalculate(draft, options, stored, tally)`` writes all outputs.
    """

    tally: Callable[..., DataFrame]
    recalculate: Callable[..., None]

    def __call__(
        self, draft: Transaction, options: Options, *tables: DataFrame
    ) -> None:
        *fact_dfs, stored_df = tables
        self.recalculate(
            draft, options, stored_df, tally=draft.scratch.keep(self.tally(*fact_dfs))
        )
