"""Reference tables for the credit data: the codebook of documented codes and the form field specifications.

Both are small and maintained by hand, so they are collected once, with a size limit, and inlined into query plans as
literals.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabrisk.functions.literals import sql_name, sql_text
from tabrisk.runtime import collect_bounded
from tabrisk.sources.tables import read_table

MAX_ENTRIES = 10_000


@dataclass(frozen=True)
class Codebook:
    """Lookup of code descriptions by feature. A code is valid only for the feature it is listed under."""

    meanings: dict[str, dict[str, str]]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Codebook":
        meanings: dict[str, dict[str, str]] = {}
        for row in sorted(
            collect_bounded(
                df.select("feature", "code", "meaning"), MAX_ENTRIES, "The codebook"
            )
        ):
            meanings.setdefault(row.feature, {})[row.code] = row.meaning
        return cls(meanings)

    def of(self, feature: str) -> dict[str, str]:
        """Return the code-to-description mapping for ``feature``."""
        return self.meanings.get(feature, {})

    def documents(self, feature: str) -> str:
        """Return a SQL predicate that checks whether the column ``feature`` holds one of its documented codes."""
        codes = ", ".join(map(sql_text, self.of(feature)))
        return f"{sql_name(feature)} IN ({codes})" if codes else "false"


@dataclass(frozen=True)
class FieldSpec:
    """Specification of a form field: its display name and, for numeric fields, the inclusive valid range."""

    feature: str
    kind: str
    caption: str
    min_value: int
    max_value: int


def read_codebook(spark: SparkSession, data_dir: str) -> Codebook:
    """Read the ``codebook`` table from ``data_dir``."""
    return Codebook.from_frame(read_table(spark, data_dir, "codebook"))


def read_form_fields(spark: SparkSession, data_dir: str) -> list[FieldSpec]:
    """Read the predictor fields from the ``field_specs`` table in ``data_dir``, in form order."""
    specs_df = read_table(spark, data_dir, "field_specs").filter("kind != 'target'")
    rows = sorted(
        collect_bounded(specs_df, MAX_ENTRIES, "The field list"),
        key=lambda row: row.field_no,
    )
    return [
        FieldSpec(row.feature, row.kind, row.caption, row.min_value, row.max_value)
        for row in rows
    ]
