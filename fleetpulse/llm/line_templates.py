"""Drop lines that recur as templates across unrelated documents.

Lines are parsed as log messages are: a tree of fixed depth leads from the
number of tokens over the leading tokens to a template. Tokens with a digit
(dates, counters, addresses) count as variable on the way down, and so does all
that follows the last level. Menus, notices and signatures end in a few busy
leaves that way, whatever their fields say.

A copied article also repeats its lines, but those are not furniture. A document
most of whose text stands in lines that others have too is therefore taken for a copy, and copies
do not count: a template is dropped only when enough documents with a text of their own have it.
It then goes from the copies as well. Lines of a single token stay, since nothing tells a menu word from a heading or a brace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import shared_folder

DEPTH = 8
# A template recurs in so many documents of their own text, and in this share of all documents ...
LEAST_DOCUMENTS = 10
LEAST_SHARE = 0.001
# ... which are at least this share of all that have it.
LEAST_OWN = 0.2

_VARIABLE = r"[^ ]*[0-9][^ ]*"


def template(line: Column) -> Column:
    """A 64-bit number of the line's leaf in the tree; null for a line without two tokens."""
    other_space = F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r"))
    line = F.trim(F.when(other_space, F.translate(line, "\t\r", "  ")).otherwise(line))
    tokens = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    leading = F.substring_index(line, " ", DEPTH)
    leading = F.when(leading.rlike("[0-9]"), F.regexp_replace(leading, _VARIABLE, "<*>")).otherwise(leading)
    return F.when(tokens > 0, F.xxhash64(tokens, leading))


def _template_lines(docs: DataFrame) -> DataFrame:
    """Each line with a template: its document's `row`, `doc_id` and `total` length, its own `leaf` and `size`, and whether it is the document's `first` of that leaf."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(template(line).alias("leaf"), F.length(line).alias("size")))
    parsed = docs.where("text is not null").select(F.monotonically_increasing_id().alias("row"), "doc_id", F.length("text").alias("total"), F.sort_array(lines).alias("lines"))
    flagged = F.transform(
        "lines", lambda line, k: F.struct(line["leaf"].alias("leaf"), line["size"].alias("size"), (~line["leaf"].eqNullSafe(F.get(F.col("lines"), k - 1)["leaf"])).alias("first"))
    )
    return parsed.select("row", "doc_id", "total", F.explode(flagged).alias("line")).select("row", "doc_id", "total", "line.*").where("leaf is not null")


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_share: float = LEAST_SHARE, least_own: float = LEAST_OWN) -> DataFrame:
    """The documents without the lines whose template recurs.

    `docs` needs `doc_id` and `text` and keeps all its columns and rows. A
    document is a copy if more than half of its characters stand in lines whose template
    another document has. A template recurs when at least `least_documents` documents that are no
    copies have it, and these are `least_share` of all documents or more, and `least_own` of those with the
    template. A text may end up empty; null texts stay null. A missing or repeated id does no harm.
    """
    shared_folder(docs.sparkSession)
    least = max(least_documents, least_share * docs.count())
    lines = _template_lines(docs).checkpoint()
    having = lines.where("first").groupBy("leaf").agg(F.count("*").alias("n"))
    copies = lines.join(having.where("n > 1"), "leaf").groupBy("row").agg(F.sum("size").alias("shared"), F.max("total").alias("total")).where("2 * shared > total").select("row")
    own = lines.where("first").join(copies, "row", "left_anti").groupBy("leaf").agg(F.count("*").alias("own")).where(F.col("own") >= least)
    recurring = own.join(having, "leaf").where(F.col("own") >= least_own * F.col("n")).select("leaf")
    found = lines.where("first").join(recurring, "leaf").groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set("leaf").alias("leaves"))
    whole = docs.select(F.col("doc_id").alias("own_id"), F.col("text").alias("own_text"), F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "text")).alias("others"))
    rest = F.array_join(F.filter(F.split("own_text", "\n"), lambda line: ~F.coalesce(F.array_contains("leaves", template(line)), F.lit(False))), "\n")
    return whole.join(found, F.col("own_id").eqNullSafe(F.col("found_in")), "left").select(
        *(F.when(F.col("leaves").isNull(), F.col("own_text")).otherwise(rest).alias(name) if name == "text" else F.col("others")[name].alias(name) for name in docs.columns)
    )
