"""Tasting-note jobs: scan lines, tokenize, count words and save the counts as text.

Tokens are the pieces of a line (one trailing carriage return dropped) split
on each single space; case, tabs, punctuation and Unicode form are kept, and
doubled spaces give empty tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oenolytics.functions.text import drop_trailing_cr
from oenolytics.operators import text as T
from oenolytics.plans.presentation import rounded, rounded_sql
from oenolytics.session import fresh_dir
from oenolytics.sources.tables import read_table
from oenolytics.sources.text import read_counts_text, write_counts_text

NOTES = "tasting_notes"

_TOKENS_SQL = """
(SELECT line_id, source_file, unnest(string_split(
    CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END, ' ')) AS word
 FROM tasting_notes)
"""


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NOTES)


def scan_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note line without its trailing carriage return, with its length in code points."""
    clean = drop_trailing_cr("value")
    return _read_notes(spark, data_dir).select("line_id", clean.alias("value"), F.char_length(clean).cast("int").alias("n_chars"))


SCAN_NOTE_LINES_SQL = """
SELECT line_id, v AS value, CAST(length(v) AS INTEGER) AS n_chars
FROM (SELECT line_id, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v FROM tasting_notes)
"""


def tokenize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every note line: line_id, position, token."""
    return T.tokenize(_read_notes(spark, data_dir))


TOKENIZE_NOTES_SQL = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT line_id, string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END, ' ') AS t
      FROM tasting_notes)
"""


def token_frequency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token per notes file."""
    return T.word_counts(_read_notes(spark, data_dir), by=("source_file",))


TOKEN_FREQUENCY_BY_SOURCE_SQL = f"""
SELECT source_file, word, count(*) AS count FROM {_TOKENS_SQL} GROUP BY source_file, word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent non-empty tokens of the notes, ties by token."""
    return T.top_words(_read_notes(spark, data_dir), 100)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS count
FROM {_TOKENS_SQL} WHERE word <> '' GROUP BY word ORDER BY count DESC, word LIMIT 100
"""


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent non-empty tokens from mergeable heavy-hitter summaries."""
    return T.approx_top_words(_read_notes(spark, data_dir), 100)


def word_count_job(spark: SparkSession, lines: DataFrame, output: str) -> DataFrame:
    """Count tokens, save 'word TAB count' text part files into a new folder, return them.

    The returned rows are read back from the saved files, so the counting job
    runs once. The folder must not exist.
    """
    write_counts_text(T.word_counts(lines), output)
    return read_counts_text(spark, output)


def word_count_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all note lines, saved as text in a new folder under the work root."""
    return word_count_job(spark, _read_notes(spark, data_dir), fresh_dir(spark, "word_counts"))


WORD_COUNT_NOTES_SQL = f"SELECT word, count(*) AS count FROM {_TOKENS_SQL} GROUP BY word"


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the note token counts as text lines into a new folder and read them back."""
    return word_count_notes(spark, data_dir)


WRITE_WORD_COUNTS_SQL = WORD_COUNT_NOTES_SQL


def panel_signature_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each tasting panel's notes apart from those of the other panels."""
    panel = F.get(F.split("source_file", "/"), 1).alias("panel")
    counts = T.word_counts(_read_notes(spark, data_dir).select(panel, "value"), by=("panel",))
    return rounded(T.signature_words(counts.where("word != ''"), "panel"))


PANEL_SIGNATURE_WORDS_SQL = rounded_sql(f"""
WITH c AS (SELECT string_split(source_file, '/')[2] AS panel, word, count(*) AS a FROM {_TOKENS_SQL} WHERE word <> '' GROUP BY ALL),
w AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY panel) AS size_a,
             sum(a) OVER () - sum(a) OVER (PARTITION BY panel) AS size_b FROM c),
s AS (SELECT *, (a + b) / (size_a + size_b) AS p FROM w WHERE size_b > 0 AND a * size_b > b * size_a),
r AS (SELECT panel, word, a AS count,
             2 * (a * ln(a / (size_a * p)) + CASE WHEN b > 0 THEN b * ln(b / (size_b * p)) ELSE 0 END) AS score FROM s)
SELECT panel, CAST(row_number() OVER (PARTITION BY panel ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM r QUALIFY rank <= 20
""", ["score"])


def words_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of words that tasters use together in at least 1% of the notes, and how much more often than by chance."""
    return rounded(T.words_together(_read_notes(spark, data_dir)))


WORDS_USED_TOGETHER_SQL = rounded_sql("""
WITH RECURSIVE notes AS (
  SELECT line_id, list_filter(string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END, ' '), lambda w: w <> '') AS words
  FROM tasting_notes),
total AS (SELECT count(*) AS n FROM notes WHERE len(words) > 0),
uses AS (SELECT DISTINCT line_id, unnest(words) AS word FROM notes),
frequent AS (
  SELECT word, list(line_id) AS lines, count(*) / any_value(n) AS share FROM uses, total
  GROUP BY word HAVING 100 * count(*) >= any_value(n)),
sets AS (
  SELECT [word] AS words, lines, share AS chance FROM frequent
  UNION ALL
  SELECT list_append(s.words, f.word), list_intersect(s.lines, f.lines), s.chance * f.share
  FROM sets AS s JOIN frequent AS f ON f.word > s.words[-1], total
  WHERE 100 * len(list_intersect(s.lines, f.lines)) >= n)
SELECT words, len(lines) AS n_notes, len(lines) / n / chance AS lift FROM sets, total WHERE len(words) > 1
""", ["lift"])
