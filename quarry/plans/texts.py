"""Text jobs over documents and conversations: word counts, comment extraction, transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import concat_by
from quarry.session import job_dir
from quarry.sources import files
from quarry.sources.tables import read_table

# A word: a maximal run of ASCII letters and apostrophes.
WORD_PATTERN = "[A-Za-z']+"
# A comment: three single quotes, at least one character, three single quotes (greedy, across lines).
COMMENT_PATTERN = "(?s)'''.+'''"
COMMENT_FALLBACK_CHARS = 10
# Every character that Unicode calls white space, and the four separators U+001C to U+001F.
WHITE_SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"

# A word is common if one document in so many holds it. There are at most so many times the words of a usual document,
# however large the collection.
COMMON = 10_000
# Bytes of text whose words are ranked at a time.
KEYWORD_BYTES = 32_000_000


def words(text_col: str = "text"):
    """The words of a text, in order (an empty list for NULL text)."""
    return F.coalesce(F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def word_count(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word over all documents, case kept."""
    tokens = documents.select(F.explode(words(text_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_document_frequency(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Words as they stand between white space, with their occurrences and the number of documents that hold them.

    A document sends each of its words once more for itself, so both numbers come from one aggregation and no
    document is ever grouped.
    """
    pieces = documents.select(F.filter(F.split(F.col(text_col), WHITE_SPACE), lambda w: w != "").alias("words"))
    counted = F.concat(F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("count"), F.lit(0).alias("documents"))),
                       F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("count"), F.lit(1).alias("documents"))))
    return pieces.select(F.inline(counted)).groupBy("word").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _word_counts(texts: DataFrame, size: int) -> DataFrame:
    """Each document's words, in lower case, with their occurrences in it.

    Texts are dealt by document once and their words counted in place, so no table of words is sent or held.
    """
    parts = max(size // KEYWORD_BYTES + 1, texts.sparkSession.sparkContext.defaultParallelism)
    whole = texts.repartition(parts, "doc_id").groupBy("doc_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    found = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    ordered = whole.select("doc_id", F.sort_array(F.transform(found, F.lower)).alias("words")).where(F.size("words") > 0)
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                      lambda i: (i == 0) | (F.get(F.col("words"), i) != F.get(F.col("words"), i - 1)))
    counts = F.transform("starts", lambda at, k: F.struct(F.get(F.col("words"), at).alias("word"), (
        F.coalesce(F.get(F.col("starts"), k + 1), F.size("words")) - at).cast("bigint").alias("count")))
    return ordered.withColumn("starts", starts).select("doc_id", F.inline(counts))


def document_keywords(documents: DataFrame, keep: int = 10) -> DataFrame:
    """The words that best set each document apart: often in it, and in few others.

    A word scores its occurrences times the logarithm of how many times rarer than a word of every document it is. Words
    are runs of letters with their marks, in any case. Most words of a text are common ones, whose rarity every task
    knows, so a document's best of them are picked where it lies; only rare words are sent to meet their rarity.
    """
    texts = documents.where("text IS NOT NULL").select("doc_id", "text")
    total, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    counts = _word_counts(texts, size)
    spread = counts.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = spread.select("word", "holders", F.log(F.lit(total) / F.col("holders")).alias("rarity"))
    is_common = F.col("holders") * COMMON >= total
    common = F.broadcast(rarity.where(is_common).drop("holders"))
    rare = rarity.where(~is_common).drop("holders")
    known = counts.join(common, "word").unionByName(counts.join(common, "word", "left_anti").join(rare, "word"))
    scored = known.withColumn("score", F.round(F.col("count") * F.col("rarity"), 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= keep).select("doc_id", "rank", "word", "count", "score")


def word_total(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Total number of words over all documents (one row), without exploding the words."""
    return documents.agg(F.coalesce(F.sum(F.size(words(text_col))), F.lit(0)).cast("bigint").alias("words"))


def lines_of(text_col: str = "text"):
    """The lines of a text (split at line feeds)."""
    return F.explode(F.split(F.col(text_col), "\n", -1))


def space_tokens(line):
    """Tokens of a line split at every single space; empty tokens are kept."""
    return F.split(line, " ", -1)


def word_count_lowercase(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Token counts after removing commas and lower-casing each line, splitting at single spaces."""
    lines = documents.select(lines_of(text_col).alias("line"))
    cleaned = F.lower(F.replace(F.col("line"), F.lit(","), F.lit("")))
    return lines.select(F.explode(space_tokens(cleaned)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def extract_comments(files: DataFrame, name_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per file, the text from its first through its last triple quote, else its first characters.

    The file's lines are glued in order with no separator (line feeds and the
    carriage returns before them are removed) before matching.
    """
    glued = F.regexp_replace(F.col(text_col), "\r?\n", "")
    match = F.regexp_extract(glued, f"({COMMENT_PATTERN})", 1)
    comment = F.when(glued.isNull(), F.lit(None).cast("string")).when(match != "", match).otherwise(
        F.substring(glued, 1, COMMENT_FALLBACK_CHARS)
    )
    return files.select(F.col(name_col), comment.alias("comment"))


def list_file_comments(files: DataFrame, name_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every triple-quoted comment of each file, quotes included, numbered from 1 in the order of the file.

    A file without a comment gives its first characters at position 0. Lines are glued as in ``extract_comments``.
    """
    glued = files.select(name_col, F.regexp_replace(F.col(text_col), "\r?\n", "").alias("glued"))
    comments = F.regexp_extract_all("glued", F.lit("(?s)'''.*?'''"), F.lit(0))
    numbered = F.transform(comments, lambda c, i: F.struct((i + 1).alias("position"), c.alias("comment")))
    start = F.array(F.struct(F.lit(0).alias("position"), F.substring("glued", 1, COMMENT_FALLBACK_CHARS).alias("comment")))
    return glued.select(name_col, F.explode(F.when(F.size(comments) > 0, numbered).otherwise(start)).alias("found")).select(
        name_col, "found.*")


def store_file_comments(files_with_text: DataFrame, path: str) -> DataFrame:
    """Writes the comments of all files to text files, one JSON object per line, and returns them read back."""
    found = list_file_comments(files_with_text)
    files.write_json(found, path)
    return found.sparkSession.read.schema(found.schema).json(path)


def conversation_transcripts(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns joined by line feeds in turn order (then role, then text)."""
    out = concat_by(conversations, "conv_id", "text", ["turn", "role", "text"], "\n", out_col="transcript")
    return out.select("conv_id", "transcript", F.col("rows").cast("bigint").alias("turns"))


def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(read_table(spark, base_dir, "documents"))


def run_word_count_lowercase(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_lowercase(read_table(spark, base_dir, "documents"))


def run_document_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return document_keywords(read_table(spark, base_dir, "documents"))


def run_word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the counts as text files, tab between word and numbers, and returns them read back."""
    path = f"{job_dir(spark, 'word_frequency')}/text"
    counts = word_document_frequency(read_table(spark, base_dir, "documents"))
    files.write_text(counts.select(F.concat_ws("\t", "word", "count", "documents").alias("value")), path)
    fields = F.split("value", "\t")
    return spark.read.text(path).select(fields[0].alias("word"), fields[1].cast("bigint").alias("count"),
                                        fields[2].cast("bigint").alias("documents"))


def run_word_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_total(read_table(spark, base_dir, "documents"))


def run_extract_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_comments(read_table(spark, base_dir, "documents"))


def run_conversation_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversation_transcripts(read_table(spark, base_dir, "conversations"))


# ----------------------------------------------------------------- the same results as SQL, for checks in DuckDB

WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM documents)
GROUP BY word"""

WORD_DOCUMENT_FREQUENCY_SQL = r"""
WITH w AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
           FROM documents)
SELECT word, count(*) AS count, count(DISTINCT doc_id) AS documents FROM w WHERE word <> '' GROUP BY word"""

WORD_TOTAL_SQL = """
SELECT CAST(coalesce(SUM(len(regexp_extract_all(text, '[A-Za-z'']+'))), 0) AS BIGINT) AS words FROM documents"""

WORD_COUNT_LOWERCASE_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(string_split(lower(replace(line, ',', '')), ' ')) AS word FROM l)
GROUP BY word"""

EXTRACT_COMMENTS_SQL = """
WITH g AS (SELECT doc_id, regexp_replace(text, '\\r?\\n', '', 'g') AS glued FROM documents)
SELECT doc_id,
       CASE WHEN glued IS NULL THEN NULL
            WHEN regexp_extract(glued, '(?s)''''''.+''''''', 0) <> '' THEN regexp_extract(glued, '(?s)''''''.+''''''', 0)
            ELSE substring(glued, 1, 10) END AS comment
FROM g"""

CONVERSATION_TRANSCRIPTS_SQL = """
SELECT conv_id,
       string_agg(text, chr(10) ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS transcript,
       COUNT(*) AS turns
FROM conversations GROUP BY conv_id"""

DOCUMENT_KEYWORDS_SQL = r"""
WITH d AS (SELECT doc_id, text FROM documents WHERE text IS NOT NULL),
w AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS word FROM d),
c AS (SELECT doc_id, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS holders FROM w GROUP BY doc_id, word),
s AS (SELECT doc_id, word, count, round(count * ln((SELECT count(*) FROM d) / holders), 6) AS score FROM c)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM s WHERE score > 0 QUALIFY rank <= 10"""
