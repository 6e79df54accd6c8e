"""Removes lines that recur across documents, such as licences and menus.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their leading words.  Within a leaf, a line's words show how many documents
share its template.  Words that only a small part of those have at their place
are variable fields.  Lines that agree in all else share the template, as do
equal lines.  The first document that has a template keeps its lines; they leave
all others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import kept, read_table

LEADING_WORDS = 3
MIN_WORDS = 1
MIN_DOCUMENTS = 3
#: Lines of fewer words have no fields.
FIELD_WORDS = 5
#: The share of the words after the leading ones that must be fixed.
FIXED_SHARE = 0.5
#: The share of a template's documents that have a fixed word at its place.
COMMON_SHARE = 0.5
#: The share of the documents with a template's words that must have the template; chance meetings of common words have less.
TEMPLATE_SHARE = 0.1
FIELD = "<*>"
#: A template's lines are dealt to so many tasks, as one may hold a large part of all lines.
SPREAD = 8


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_words: int = MIN_WORDS) -> DataFrame:
    """All documents without the lines whose template recurs across documents.

    Returns the given columns with ``text`` rewritten, and ``dropped_lines``,
    how many lines left it, in place of any such column given.  A template recurs when at least ``min_documents``
    documents have it; lines under ``min_words`` words always stay, as do lines
    without a letter or digit, such as closing brackets.  Null texts stay null and count for nothing.  Rows with the same id
    and text count as one document.  A document may end up empty but is never
    dropped.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key"))
    lines = rows.select(
        "doc_key", F.col("row.doc_id").alias("doc_id"), F.posexplode(F.split("row.text", "\n")).alias("line_no", "line")
    ).where((F.length("line") >= 2 * min_words - 1) & F.col("line").rlike(r"[\p{L}\p{N}]"))
    words = F.split(F.trim("line"), r"[ \t\r]+")
    lead = F.transform(F.slice(words, 1, LEADING_WORDS), lambda w: F.when(w.rlike("[0-9]"), F.lit(FIELD)).otherwise(w))
    lines = lines.select("doc_key", "doc_id", "line_no", words.alias("words"), lead.alias("lead")).where(F.size("words") >= min_words)
    leaf = F.xxhash64(F.size("words"), "lead").alias("leaf")
    lines = lines.select("doc_key", "doc_id", "line_no", leaf, F.xxhash64("words").alias("line_key"), "words")

    recurring = F.count_distinct("doc_key") >= min_documents
    leaves = kept(lines.groupBy("leaf").agg(recurring.alias("recurs")).where("recurs").select("leaf"))
    lines = kept(lines.join(leaves, "leaf", "left_semi"))

    distinct = lines.groupBy("leaf", "line_key", "words").agg(F.count_distinct("doc_key").alias("documents"))
    places = distinct.select("leaf", "line_key", "documents", F.posexplode("words").alias("place", "word"))
    common = places.groupBy("leaf", "place", "word").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents)
    part = F.struct("place", "word", F.coalesce("n", F.lit(0)).alias("n"))
    parts = places.join(common, ["leaf", "place", "word"], "left").groupBy("leaf", "line_key").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.first("documents").alias("documents"))
    rest = F.slice("parts", LEADING_WORDS + 1, F.greatest(F.size("parts") - LEADING_WORDS, F.lit(0)))["n"]
    # So many documents have the rarest word of those that must be fixed.
    parts = parts.withColumn("sharing", F.get(F.sort_array(rest, asc=False), F.ceil(F.size(rest) * FIXED_SHARE).cast("int") - 1))
    fixed = F.transform("parts", lambda p: F.when(
        (p["n"] >= min_documents) & (p["n"] >= F.col("sharing") * COMMON_SHARE), p["word"]).otherwise(F.lit(FIELD)))
    with_fields = F.when((F.size("parts") >= FIELD_WORDS) & (F.col("sharing") >= min_documents), F.struct(F.xxhash64("leaf", fixed).alias("template"), "sharing"))
    equal = F.when(F.col("documents") >= min_documents, F.struct(F.xxhash64("leaf", "line_key").alias("template"), F.lit(0).cast("long").alias("sharing")))
    templates = parts.select("line_key", F.explode(F.array_compact(F.array(with_fields, equal))).alias("of")).select("line_key", "of.*")

    found = kept(lines.select("doc_key", "doc_id", "line_no", "line_key").join(templates, "line_key"))
    first = F.min(F.struct("doc_id", "doc_key"))["doc_key"]
    documents = F.count_distinct("doc_key")
    recurs = (documents >= min_documents) & (documents >= F.max("sharing") * TEMPLATE_SHARE)
    shared = found.groupBy("template").agg(recurs.alias("recurs"), first.alias("keeper")).where("recurs")
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    found = found.withColumn("part", F.pmod("doc_key", F.lit(SPREAD)).cast("int"))
    dropped = (
        found.join(shared, ["template", "part"]).where("doc_key != keeper")
        .groupBy("doc_key").agg(F.collect_set("line_no").alias("gone"))
    )
    marked = rows.join(dropped, "doc_key", "left")
    stays = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(stays, "\n")).alias("text")
    columns = [text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "dropped_lines"]
    return marked.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("dropped_lines"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, rid of the lines that they share with earlier ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)
