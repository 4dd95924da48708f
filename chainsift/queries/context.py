"""Shared inputs of the jobs over one folder of landed tables.

A :class:`Source` reads the landed tables lazily and holds the parsed
catalogue and the collected program descriptions, which are computed once
per session and folder (definitions are a small fixed set, read at
start-up).  Data tables are never cached.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsift.plans.catalogue import Catalogue
from chainsift.plans.program import Programs, collect_programs
from chainsift.session import apply_conf
from chainsift.sources import tables

_SOURCES: dict = {}

TIDEPOOL = "tidepool"
QUILL = "quill_registry"


class Source:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @property
    def raw_tx(self) -> DataFrame:
        return self.table("raw_transactions")

    @property
    def raw_accounts(self) -> DataFrame:
        return self.table("raw_accounts")

    @property
    def raw_signatures(self) -> DataFrame:
        return self.table("raw_signatures")

    @property
    def notifications(self) -> DataFrame:
        return self.table("log_notifications")

    @property
    def signature_lists(self) -> DataFrame:
        return self.table("signature_lists")

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue(self.table("program_definitions"))

    @cached_property
    def programs(self) -> Programs:
        return collect_programs(self.catalogue)

    def program_id(self, name: str) -> str:
        return self.programs.by_name(name).program_id

    def obj(self, program: str, kind: str, name: str):
        return self.programs.by_name(program).find(kind, name)


def source(spark: SparkSession, folder: str) -> Source:
    """The memoised :class:`Source` of ``folder`` in this session; landing
    another definition file makes a new one."""
    apply_conf(spark)
    landed = tuple(sorted(tables.definitions(spark, folder).inputFiles()))
    key = (spark.sparkContext.applicationId, folder, landed)
    found = _SOURCES.get(key)
    if found is None:
        found = Source(spark, folder)
        _SOURCES[key] = found
    return found


def utc(text: str):
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(text))
