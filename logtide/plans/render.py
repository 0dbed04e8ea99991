"""Jobs turning landed records into JSON values or log lines."""

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import enrich, render
from logtide.plans.common import landed, landed_deliveries
from logtide.schemas import TOPIC_ID_COLUMNS

# A template exercising every token, with literal braces.
DEFAULT_TEMPLATE = '%v %h [%d %Z] "%m %U %H" %s %b "%R" "%u" {%v}'


def to_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decodable located record re-serialised in the output topic's layout."""
    recs = landed_deliveries(spark, tables_dir)
    return enrich.to_json_records(recs, extra=TOPIC_ID_COLUMNS)


def render_log_lines(spark: SparkSession, tables_dir: str, layout: str = "elf") -> DataFrame:
    return render.render_log_lines(landed(spark, tables_dir), layout)


def render_custom_pattern(spark: SparkSession, tables_dir: str,
                          pattern: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Landed records through a %-token template; an unknown token fails before any table is opened."""
    render.compile_pattern(pattern, render.token_columns())
    return render.render_custom_pattern(landed(spark, tables_dir), pattern)
