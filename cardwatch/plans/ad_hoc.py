"""Operations, histories and marts computed directly from the input tables for ad hoc queries."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardwatch.facts.cleaning import (
    CAST_EXPRESSIONS,
    deduplicate_deliveries,
    clean_deliveries,
)
from cardwatch.facts.sequences import build_card_timelines
from cardwatch.history.merge import build_history
from cardwatch.history.specs import CORRECTED_SPECS, HistorySpec
from cardwatch.mart.point_in_time import Histories, build_mart, with_city
from cardwatch.operators.duplicates import repartition_unless_skewed
from cardwatch.operators.timelines import Timelines
from cardwatch.rules.corrected import DEFAULT_RULES
from cardwatch.session import run_concurrently
from cardwatch.sources.tables import read_input
from cardwatch.storage.scratch import stage

ALL_ENTITIES = tuple(CORRECTED_SPECS)


def read_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated operations. The result is lazy, so stage it before reading it more than once."""
    raw_df = read_input(spark, data_dir, "card_transactions")
    return deduplicate_deliveries(
        repartition_unless_skewed(
            clean_deliveries(raw_df),
            ["transaction_id"],
            like=raw_df.where("transaction_id <> ''"),
        )
    )


def read_operations_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `read_operations` with a nullable `terminal_city` column. The result is also lazy."""
    terminals = stage_histories(spark, data_dir, ["terminals"])["terminals"]
    terminal_keys = read_input(spark, data_dir, "card_transactions").selectExpr(
        f"{CAST_EXPRESSIONS['terminal']} AS terminal"
    )
    return with_city(
        read_operations(spark, data_dir), terminals, "left", like=terminal_keys
    )


def stage_histories(
    spark: SparkSession,
    data_dir: str,
    entities: Iterable[str] = ALL_ENTITIES,
    specs: Mapping[str, HistorySpec] = CORRECTED_SPECS,
) -> Histories:
    """Build the entity histories concurrently and stage them so that joins have accurate size estimates."""

    def build_and_stage(spec: HistorySpec) -> tuple[str, DataFrame]:
        return spec.entity, stage(
            build_history(read_input(spark, data_dir, spec.source), spec)
        )

    return dict(
        run_concurrently(
            spark, *(partial(build_and_stage, specs[entity]) for entity in entities)
        )
    )


@dataclass(frozen=True)
class BankDataset:
    """Materialized operations and histories, either read from a warehouse or staged from the input tables by `load`."""

    operations: DataFrame
    histories: Histories

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        entities: Iterable[str] = ALL_ENTITIES,
        specs: Mapping[str, HistorySpec] = CORRECTED_SPECS,
    ) -> Self:
        operations, histories = run_concurrently(
            spark,
            lambda: stage(read_operations(spark, data_dir)),
            lambda: stage_histories(spark, data_dir, entities, specs),
        )
        return cls(operations, histories)

    def with_city(self, how: str = "inner") -> DataFrame:
        """Return the operations enriched with `terminal_city`."""
        return with_city(self.operations, self.histories["terminals"], how)

    def mart(self) -> DataFrame:
        return build_mart(self.operations, self.histories)

    def mart_timelines(self) -> Timelines:
        return build_card_timelines(self.mart(), like=self.operations)

    def flagged_mart(self) -> DataFrame:
        """Return the mart with a boolean column for each of the four rules."""
        return DEFAULT_RULES.flag(self.mart(), like=self.operations)
