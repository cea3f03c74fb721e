"""Find personal data in texts: fixed patterns first, then identifiers that stand in the same places.

E-mail addresses, IP addresses, card and phone numbers have a known form. They
are the seeds of a search for identifiers of unknown form: the words around the
seeds are patterns (the two words before, the word before, the words on both sides),
and a pattern is trusted when most of the different tokens
that stand in it are already known. Tokens in trusted patterns become known in turn,
which can raise further patterns. Patterns and tokens form a graph that Spark
scores anew in every round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import shared_folder

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_KNOWN = 5
LEAST_SHARE = 0.7
# Tasks over which the rows of a very common pattern or token are dealt.
PARTS = 16

# A match begins at the first character that can begin one, or right after the last match.
# Possessive quantifiers keep the search linear on very long runs of digits or letters.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A token with a digit, without the punctuation that follows it.
_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9](?:\S*[^\s.,;:!?)\]}\"'])?"
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
# Matches whose places are counted together.
_BLOCK = 128
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right: every second digit from the right counts twice."""
    digits = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their place in the text, counted in characters, and the two words before and the word after each.

    The words have small letters, and 0 for every digit.

    Places are counted within blocks of matches first, then the blocks are moved
    to their own place; so the work stays in proportion to the matches.
    """

    def plain(words: Column) -> Column:
        return F.translate(F.lower(words), "\n\r\t123456789", "   000000000")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["between"])
        end = start + F.char_length(pair["found"])
        before = F.substring_index(F.rtrim(plain(pair["between"])), " ", -2)
        after = F.substring_index(F.ltrim(plain(pair["next"])), " ", 1)
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("value"), before.alias("before"), after.alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda span: F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"], span["before"], span["after"]))

    def placed(blocks: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        places = F.aggregate(blocks, start, lambda state, block: F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["all"], F.array(state["at"])).alias("all")))
        return F.flatten(F.zip_with(blocks, places["all"], moved))

    def spans(pairs: Column) -> Column:
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
        begins = F.sequence(F.lit(1), F.size(pairs), F.lit(_BLOCK))
        return F.when(F.size(pairs) > 0, _with(F.transform(begins, lambda begin: F.aggregate(F.slice(pairs, begin, F.lit(_BLOCK)), empty, step)), placed)).otherwise(F.array().cast(_SPANS))

    def pairs(own: Column) -> Column:
        # What follows the last match begins no pair, but holds the word after it.
        n, found, between = F.size(own["found"]), own["found"], own["between"]
        return F.arrays_zip(F.slice(between, F.lit(1), n).alias("between"), found.alias("found"), F.slice(between, F.lit(2), n).alias("next"))

    own = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return _with(own, lambda own: _with(pairs(own), spans))


def _known_spans(text: Column) -> Column:
    """Spans of all kinds by start, then kind."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    has_digit = text.rlike("[0-9]")
    guards = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")) & has_digit}

    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(_matches(text, _PATTERNS[kind]), lambda span: _valid(kind, span["value"]))
        return F.transform(valid, lambda span: F.struct(span["start"], F.lit(rank).alias("rank"), span["end"], span["value"]))

    return F.array_sort(F.concat(*(F.when(guards.get(kind, has_digit), spans(rank, kind)).otherwise(none) for rank, kind in enumerate(KINDS))))


def _patterns() -> Column:
    """The patterns that a token stands in, from most to least particular; a token at the start of a text has none."""
    word = F.substring_index("before", " ", -1)
    around = F.when(F.col("after") != "", F.concat(word, F.lit(" _ "), "after"))
    return F.array_compact(F.array_distinct(F.array(F.concat("before", F.lit(" _")), around, F.concat(word, F.lit(" _")))))


def _joined(rows: DataFrame, few: DataFrame, key: str, by: str, how: str) -> DataFrame:
    """Join by a key that may hold a large share of all rows: `by` deals them over several tasks, each with a copy of the few."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    copies = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(copies, [key, "part"], how).drop("part")


def _discovered(tokens: DataFrame, rounds: int) -> DataFrame:
    """Tokens of no known form that stand in trusted patterns, wherever they occur.

    `tokens` has `row`, `start`, `end`, `value`, `before`, `after` and `seed`. A pattern's
    trust is the share of its different tokens that are known. Tokens that are
    part of a seed anywhere, such as a country code, are never found by themselves.
    """
    graph = tokens.where("before != ''").select(F.explode(_patterns()).alias("pattern"), "value", "seed")
    graph = graph.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).withColumn("known", F.col("seed")).checkpoint()
    for _ in range(rounds):
        trusted = (
            graph.groupBy("pattern")
            .agg(F.count("*").alias("n"), F.count_if("known").alias("n_known"))
            .where((F.col("n_known") >= LEAST_KNOWN) & (F.col("n_known") >= LEAST_SHARE * F.col("n")))
            .select("pattern")
        )
        reached = _joined(graph, trusted, "pattern", "value", "left_semi").select("value").distinct().withColumn("reached", F.lit(True))
        known = F.col("known") | F.coalesce("reached", F.lit(False))
        graph = _joined(graph, reached, "value", "pattern", "left").select("pattern", "value", "seed", known.alias("known")).checkpoint()
    new = graph.groupBy("value").agg(F.max("seed").alias("seed"), F.max("known").alias("known")).where("known and not seed")
    return _joined(tokens.where("not seed"), new.select("value"), "value", "row", "left_semi")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Each document's personal data as `spans`: `start`, `end` (exclusive, in characters), `kind` and `value`.

    `docs` needs `doc_id` and `text`; other columns are left aside. There is one
    row per input row, with `spans` in order of place. Kinds are `email`, `ip`, `card`,
    `phone`, which may overlap, and `identifier` for tokens with a digit found by what stands around them;
    the latter never overlap the others. A null text counts as empty.
    """
    shared_folder(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    tokens = F.when(text.rlike("[0-9]"), _matches(text, _TOKEN)).otherwise(F.array().cast(_SPANS))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _known_spans(text).alias("known"), tokens.alias("tokens")).checkpoint()
    overlaps = F.exists("known", lambda span: (span["start"] < F.col("token.end")) & (span["end"] > F.col("token.start")))
    single = rows.where(F.size("tokens") > 0).select("row", "known", F.explode("tokens").alias("token")).select("row", "token.*", overlaps.alias("seed"))
    found = _discovered(single, rounds).groupBy("row").agg(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", "value")).alias("found"))
    kinds = F.array(*map(F.lit, [*KINDS, "identifier"]))
    spans = F.array_sort(F.concat("known", F.coalesce("found", F.array().cast(rows.schema["known"].dataType))))
    named = F.transform(spans, lambda span: F.struct(span["start"], span["end"], F.get(kinds, span["rank"]).alias("kind"), span["value"]))
    return rows.join(found, "row", "left").select("doc_id", named.alias("spans"))
