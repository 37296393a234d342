"""Word, line and vocabulary counts over a collection of documents.

Documents are rows with a ``doc_id`` and a ``text``; lines and tokens are
produced with generators (``posexplode``), so a document is never copied and
every count is a partially aggregated ``groupBy``: each task combines its own
rows before the shuffle, and a frequent word only adds one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.text import initial, initial_class, split_lines, tokens
from tarmac.session import stored

# A word is common if more than one of so many documents has it.
RARE = 1000


def document_lines(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: ``doc_id``, 1-based ``line_no``, ``line`` and any
    ``keep`` columns of the document."""
    return documents.select(
        "doc_id", *keep, F.posexplode(split_lines("text")).alias("pos", "line")
    ).select("doc_id", *keep, (F.col("pos") + 1).alias("line_no"), "line")


def line_tokens(lines: DataFrame, mode: str) -> DataFrame:
    """One row per token of each line: doc_id, line_no, 1-based pos, word."""
    return lines.select(
        "doc_id", "line_no", F.posexplode(tokens("line", mode)).alias("pos", "word")
    ).select("doc_id", "line_no", (F.col("pos") + 1).alias("pos"), "word")


def all_mode_tokens(lines: DataFrame, modes=("words", "regex", "space")) -> DataFrame:
    """Tokens of every line in several modes, one row per (mode, token).

    One generator emits the tokens of all modes, so the lines are read once."""
    per_mode = F.array(
        *[F.struct(F.lit(m).alias("mode"), tokens("line", m).alias("words")) for m in modes]
    )
    return (
        lines.select("doc_id", "line_no", F.inline(per_mode))
        .select("mode", "doc_id", "line_no", F.posexplode("words").alias("pos", "word"))
        .select("mode", "doc_id", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word")
    )


def text_tokens(documents: DataFrame, mode: str = "words") -> DataFrame:
    """Tokens of whole texts (``words`` mode needs no line split)."""
    return documents.select(F.explode(tokens("text", mode)).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word (exact text)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_by_initial(words: DataFrame) -> DataFrame:
    """Per initial class: distinct words and their sorted distinct initials.

    Words are de-duplicated first (one shuffle on the word, partial
    aggregation per task), then the per-class aggregate only sees distinct
    words; the initials per class are bounded by the alphabet."""
    distinct = words.select("word").distinct()
    return (
        distinct.withColumn("class", initial_class("word"))
        .groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("n_words"),
            F.sort_array(F.collect_set(initial("word"))).alias("initials"),
        )
    )


def vocabulary_by_length(words: DataFrame, buckets: int = 10) -> DataFrame:
    """Distinct words per word length (in code points) modulo ``buckets``."""
    distinct = words.select("word").distinct()
    return (
        distinct.groupBy((F.length("word") % buckets).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_words"))
    )


def round_robin_counts(lines: DataFrame, buckets: int = 3) -> DataFrame:
    """Lines dealt to buckets by 1-based position modulo ``buckets`` within
    each document, counted per bucket."""
    return lines.groupBy((F.col("line_no") % buckets).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


def line_counts(lines: DataFrame, unit: str = "source") -> DataFrame:
    """Lines per ``unit`` value (NULL is its own group) plus a total row
    ``'ALL'``, in one rollup aggregate."""
    rolled = lines.rollup(unit).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    is_total = F.col("gid") == 1
    return rolled.select(
        F.when(is_total, F.lit("ALL")).otherwise(F.col(unit)).alias("unit"),
        is_total.alias("is_total"),
        "n",
    )


def stage_counts(lines: DataFrame, mode: str = "regex") -> DataFrame:
    """Lines, tokens and distinct tokens in one pass and one aggregate.

    ``posexplode_outer`` keeps lines without tokens as a single row with a
    NULL position, so lines, tokens and distinct words are all counted from
    the same rows."""
    exploded = lines.select(F.posexplode_outer(tokens("line", mode)).alias("pos", "word"))
    counts = exploded.agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("lines"),
        F.count("word").alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
    )
    return counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in ("lines", "tokens", "distinct_words")]
            )
        )
    )


def first_line(documents: DataFrame) -> DataFrame:
    """The first line of the document with the smallest ``doc_id``.  Planned
    as a top-1 per task, so documents are never sorted globally."""
    first = documents.select("doc_id", "text").orderBy("doc_id").limit(1)
    return first.select("doc_id", F.element_at(split_lines("text"), 1).alias("line"))


def lookup_word(counts: DataFrame, word: str) -> DataFrame:
    """The count row of one word (exact text); no rows on a miss.  The filter
    is on the grouping key, so Spark applies it before aggregating."""
    return counts.filter(F.col("word") == word)


def approx_vocabulary_size(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``); one small sketch per task."""
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_estimate"))



def word_postings(lines: DataFrame, mode: str = "space") -> DataFrame:
    """Occurrences per (word, document): one row per pair with the count of
    that word in that document, plus the word's total over all documents.

    The postings stay rows (sorted by word and document when stored) rather
    than one list per word, so a frequent word is spread over many rows and
    tasks; the per-word total is a partially aggregated sum."""
    pairs = line_tokens(lines, mode).groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.groupBy("word").agg(F.sum("n").cast("bigint").alias("total"))
    return pairs.join(totals, "word").select("word", "doc_id", "n", "total")


def document_keywords(documents: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` words that set each document apart: most occurrences times
    ``ln(documents / documents with the word)``, ties by word.

    Words that every document has weigh nothing and are left out; documents
    without words give no rows.

    Texts are brought together by document before they are split, as they are
    smaller than their counted words.  Words in more than one of ``RARE``
    documents are most of all occurrences, but there can't be many of them:
    their counts go to every task, and only rare words are shuffled to be joined."""
    by_document = documents.select("doc_id", "text").repartition("doc_id")
    words = by_document.select("doc_id", F.explode(tokens("text", "words")).alias("word"))
    pairs = stored(words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n")), "document-words")
    spread = stored(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("documents")), "word-documents")
    total = documents.filter(F.size(tokens("text", "words")) > 0).count()
    weight = F.round(F.col("n") * F.log(F.lit(float(total)) / F.col("documents")), 6)
    is_common = F.col("documents") * RARE > total
    common = F.broadcast(spread.filter(is_common))
    weighed = pairs.join(common, "word").unionByName(pairs.join(common, "word", "left_anti").join(spread.filter(~is_common), "word"))
    weighed = weighed.select("doc_id", "word", "n", weight.alias("weight")).filter("weight > 0")
    best = Window.partitionBy("doc_id").orderBy(F.desc("weight"), "word")
    return weighed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select("doc_id", "rank", "word", "n", "weight")
