"""The broker's inputs and layers as lazily built DataFrames.

``BrokerData`` reads the raw inputs from one folder and builds bronze,
silver and gold the way the streaming pipeline does, as one batch.  Nothing
is computed until a job asks for rows, so Catalyst sees the whole plan and
prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.quality import RuleSet, compile_rules, resolve_rules, rule_set_for
from tidemark.plans import layers
from tidemark.plans.feeds import INVESTORS, POSITIONS, POSTAL_CODES, QUOTES, SilverSpec
from tidemark.plans.portfolio import client_portfolio
from tidemark.sources.tables import read_table


class BrokerData:
    """Inputs of one data folder and the layers derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, now: str, only: dict[str, str] | None = None):
        """``only`` maps table names to SQL conditions: the rows known at some past instant, say."""
        self.spark = spark
        self.only = only or {}
        self.data_dir = data_dir
        self.now_text = now
        self.now: Column = F.lit(now).cast("timestamp")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name).where(self.only.get(name, "true"))

    # -------------------------------------------------------- governance

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("quality_rules")

    def with_rule_edits(self, edits: dict[int, bool]) -> BrokerData:
        """The same inputs with rules switched on or off by id; unknown ids change nothing."""
        edited = BrokerData(self.spark, self.data_dir, self.now_text, self.only)
        active = F.col("active")
        for id_stmt, on in edits.items():
            active = F.when(F.col("id_stmt") == id_stmt, on).otherwise(active)
        edited.rules = self.rules.withColumn("active", active)
        return edited

    @cached_property
    def resolved_rules(self) -> DataFrame:
        return resolve_rules(self.rules, self.table("quality_targets"), self.table("quality_links"))

    @cached_property
    def compiled_rules(self) -> DataFrame:
        return compile_rules(self.resolved_rules)

    def rule_set(self, spec: SilverSpec) -> RuleSet | None:
        return rule_set_for(self.resolved_rules, spec.target_table)

    @cached_property
    def policies(self) -> DataFrame:
        return self.table("masking_policies")

    # ------------------------------------------------------------ bronze

    def bronze_positions(self) -> DataFrame:
        messages = self.table("position_messages")
        return layers.bronze_positions(messages, self.now, layers.capture_folder(messages))

    def bronze_positions_by_day(self) -> DataFrame:
        """Bronze positions with their capture date, the unit of daily micro-batches."""
        messages = self.table("position_messages")
        return layers.bronze_positions(
            messages, self.now, layers.capture_folder(messages), carry=("dat_ref_carga",)
        )

    def landed_quotes(self) -> DataFrame:
        return layers.land_quote_pages(self.table("quote_pages"), self.now)

    def bronze_investors(self) -> DataFrame:
        return layers.bronze_investors(self.table("investor_rows"), self.now)

    def bronze_postal_codes(self) -> DataFrame:
        return layers.bronze_postal_codes(self.table("postal_rows"), self.now)

    def bronze_for(self, spec: SilverSpec) -> DataFrame:
        """The rows each silver load reads (quotes come straight from the landed pages)."""
        return {
            POSITIONS.entity: self.bronze_positions,
            QUOTES.entity: self.landed_quotes,
            INVESTORS.entity: self.bronze_investors,
            POSTAL_CODES.entity: self.bronze_postal_codes,
        }[spec.entity]()

    # ------------------------------------------------------------ silver

    def refined(self, spec: SilverSpec, bronze: DataFrame | None = None) -> layers.Refined:
        bronze = self.bronze_for(spec) if bronze is None else bronze
        masks = layers.silver_masks(self.policies, spec, bronze)
        return layers.refine(bronze, spec, self.rule_set(spec), masks)

    def silver(self, spec: SilverSpec) -> DataFrame:
        return self.refined(spec).passed

    def silver_positions(self) -> DataFrame:
        return self.silver(POSITIONS)

    def silver_quotes(self) -> DataFrame:
        return self.silver(QUOTES)

    def silver_investors(self) -> DataFrame:
        return self.silver(INVESTORS)

    def silver_postal_codes(self) -> DataFrame:
        return self.silver(POSTAL_CODES)

    # -------------------------------------------------------------- gold

    def gold(self) -> DataFrame:
        return client_portfolio(self.silver_positions(), self.silver_quotes())
