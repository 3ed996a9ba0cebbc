"""Rule-based text quality and cross-document line frequency, in DataFrame operations only.

A line that stands in many different documents of one host is boilerplate
(menus, notices, licence lines). Lines are compared without white space and
case, by hash, and documents with the same text count once, so that copies of one
page don't make its lines look common. Common lines are removed, and a document that loses more than half
of its characters with them is depleted and rejected, besides those that
fail the plain rules on length and repetition.

NULL and empty texts have no words and fail. A NULL host is a host of its own. Columns of the
input that bear the name of an added one are replaced; all others stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
# A line is common if more than so many different documents of its host have it, whatever the host's size.
COMMON_DOCUMENTS = 20
MAX_LOST_SHARE = 0.5


def _squeezed(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(_squeezed(line)))


def _free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names for intermediate values that no column of ``df`` has."""
    longest = max(map(len, [*df.columns, ""]))
    return [f"{name}_".ljust(longest + 1, "_") for name in names]


def with_text_measures(df: DataFrame, text_col: str) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (words in a repeated 3-word window)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    word_list, line_list, triple_list = _free_names(df, "words", "lines", "triples")
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: _squeezed(line) != "")
    split = df.withColumns({word_list: words, line_list: lines})
    count = F.size(word_list)
    triples = F.when(count >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), count - 3), lambda i: F.struct(
        F.xxhash64(F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2)).alias("hash"), i.alias("at")))))
    twice = F.filter(triple_list, lambda t, k: (t["hash"] == F.get(triple_list, k - 1)["hash"]) | (t["hash"] == F.get(triple_list, k + 1)["hash"]))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda t: F.array(t["at"], t["at"] + 1, t["at"] + 2))))
    return (split.withColumn(triple_list, triples)
            .withColumns({"n_words": count.cast("long"), "word_chars": F.length(_squeezed(text)).cast("long"),
                          "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
                          "n_dup_lines": (F.size(line_list) - F.size(F.array_distinct(line_list))).cast("long"),
                          "n_repeat_words": F.coalesce(F.size(covered), F.lit(0)).cast("long")})
            .drop(word_list, line_list, triple_list))


def common_lines(df: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """The common lines of every text that has any: host and text (hashes), common (array of line hashes)."""
    texts = df.select(F.xxhash64(host_col).alias("host"), F.xxhash64(text_col).alias("text"), F.filter(F.split(text_col, "\n"), lambda line: _squeezed(line) != "").alias("lines"))
    lines = texts.select("host", "text", F.explode(F.array_distinct(F.transform("lines", _line_hash))).alias("line")).distinct()
    common = lines.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > COMMON_DOCUMENTS)
    return lines.join(common, ["host", "line"]).groupBy("host", "text").agg(F.collect_list("line").alias("common"))


def judge_documents(df: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` with the text measures, kept_text (without common lines), lost_chars (in those lines), base_failed and kept."""
    host, text, found = _free_names(df, "host", "text", "common")
    common = common_lines(df, host_col, text_col).toDF(host, text, found)
    joined = df.withColumns({host: F.xxhash64(host_col), text: F.xxhash64(text_col)}).join(common, [host, text], "left")
    lines = F.split(text_col, "\n")
    own = F.filter(lines, lambda line: ~F.array_contains(found, _line_hash(line)))
    kept_text = F.when(F.col(found).isNull(), F.col(text_col)).otherwise(F.array_join(own, "\n"))
    measured = with_text_measures(joined.withColumn("kept_text", kept_text), text_col)
    lost = F.when(F.col(found).isNull(), 0).otherwise(F.col("word_chars") - F.length(_squeezed(F.col("kept_text")))).cast("long")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return (measured.withColumn("lost_chars", lost).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MAX_LOST_SHARE * F.col("word_chars")))
            .drop(host, text, found))
