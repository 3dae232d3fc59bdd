"""Running a file of analysis SQL over the loaded lines and storing every answer."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from salesmart.operators.features import derive_columns

# The standing questions about sales, in Spark SQL over the view ``sales``.
SALES_QUESTIONS = Path(__file__).with_name("sales_questions.sql")

ANSWERS_SCHEMA = "statement_no int, column_names array<string>, row_count bigint"

# What can hold a semicolon that ends nothing, and the semicolon that does.
_TOKEN = re.compile(
    r"""(?P<comment>--(?:\\\r?\n|[^\r\n])*)
      | (?P<open>/\*)
      | \b[rR](?:'[^']*'|"[^"]*")
      | '(?:[^'\\]|\\.)*'
      | "(?:[^"\\]|\\.)*"
      | `[^`]*`
      | (?P<end>;)""", re.VERBOSE | re.DOTALL)
_COMMENT_EDGE = re.compile(r"/\*|\*/")


class StatementFailed(RuntimeError):
    """A statement of a script that could not be run; names its position."""


def _comment_end(script: str, start: int) -> int:
    """Where the bracketed comment that opens at ``start`` ends; such comments nest."""
    depth = 0
    for edge in _COMMENT_EDGE.finditer(script, start):
        depth += 1 if edge.group() == "/*" else -1
        if not depth:
            return edge.end()
    return len(script)


def split_statements(script: str) -> list[str]:
    """The statements of ``script`` in order, without their comments.

    Semicolons end statements, except inside comments, quoted text and quoted names. Parts
    that hold nothing but white space and comments are no statements. Optimizer hints
    (``/*+ ... */``) stay.
    """
    statements, text, at = [], "", 0
    while token := _TOKEN.search(script, at):
        text += script[at:token.start()]
        at = token.end()
        if token["end"]:
            statements.append(text)
            text = ""
        elif token["comment"]:
            text += " "
        elif token["open"]:
            at = _comment_end(script, token.start())
            text += script[token.start():at] if script.startswith("/*+", token.start()) else " "
        else:
            text += token.group()
    return [s.strip() for s in [*statements, text + script[at:]] if s.strip()]


def run_script(lines: DataFrame, script: str, out_dir: str, view: str = "sales") -> DataFrame:
    """Run every statement of ``script`` with ``lines`` and their derived columns as the view
    ``sales``, and store each answer as a table ``answer_<position>`` under ``out_dir``, in
    place of an earlier one.

    Returns ``statement_no`` (from 1), ``column_names`` and ``row_count`` as stored, one row
    per statement. Statements that answer nothing, such as the definition of a view for later
    ones, have no columns, no rows and no table. The first statement that fails ends the run
    with ``StatementFailed``; earlier answers stay stored.
    """
    spark = lines.sparkSession
    derive_columns(lines).createOrReplaceTempView(view)
    done = []
    for number, statement in enumerate(split_statements(script), 1):
        try:
            answer = spark.sql(statement)
            rows = 0
            if answer.columns:
                path = answer_path(out_dir, number)
                answer.write.mode("overwrite").parquet(path)
                rows = spark.read.schema(answer.schema).parquet(path).count()
        except PySparkException as err:
            raise StatementFailed(f"statement {number} failed: {err}") from err
        done.append((number, answer.columns, rows))
    return spark.createDataFrame(done, ANSWERS_SCHEMA)


def answer_path(out_dir: str, number: int) -> str:
    """Where the answer of statement ``number`` is stored."""
    return f"{out_dir}/answer_{number:03d}"
