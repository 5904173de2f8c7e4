"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, so that reads skip schema inference."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from its default path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(str(path))

    def empty(self, spark: SparkSession) -> DataFrame:
        return no_rows(spark, self.schema)


CSV_LINES = Table("csv_lines", "file_path string, line_no bigint, line_text string")
STUDENT_RECORDS = Table(
    "student_records",
    "record_id bigint, sheet string, recorded_on date, school string, programme string, mentor string, "
    "tutored boolean, clubs array<string>, hours double, attendance double, absences int, "
    "prior_grade double, forecast_score double, forecast_standing string, standing string, score double",
)
MOVES = Table(
    "moves",
    "episode_id bigint, seq bigint, first_mark string, cell int, player_id bigint, engine string, "
    "played_at timestamp_ntz, received_at timestamp_ntz",
)
BOARDS = Table(
    "boards",
    "board_id bigint, player_id bigint, to_move string, grid array<array<string>>, asked_at timestamp_ntz",
)
Q_VALUES = Table(
    "q_values", "player_id bigint, mark string, state string, action int, q double"
)
STATE_VALUES = Table(
    "state_values", "player_id bigint, state string, value double, visits bigint"
)
SAVED_FILES = Table(
    "saved_files",
    "file_id bigint, player_id bigint, kind string, saved_at timestamp_ntz, body string",
)
GRAPH_NODES = Table("graph_nodes", "node_id bigint, is_max boolean, leaf_score double")
GRAPH_EDGES = Table("graph_edges", "parent_id bigint, action int, child_id bigint")
WORD_SESSIONS = Table(
    "word_sessions",
    "session_id bigint, secret string, player_id bigint, started_at timestamp_ntz",
)
ATTEMPTS = Table(
    "attempts",
    "session_id bigint, seq bigint, raw_text string, typed_at timestamp_ntz, received_at timestamp_ntz",
)
API_RESPONSES = Table(
    "api_responses",
    "response_id bigint, kind string, word string, status int, body string, fetched_at timestamp_ntz",
)


def load_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Load a table with the schema inferred from its files, for jobs that detect columns and roles at runtime."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the planner knows is empty. ``schema`` is ``name type`` pairs joined by ``", "``."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in map(str.split, schema.split(", "))
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
