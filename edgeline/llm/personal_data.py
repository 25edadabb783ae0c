"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeline.llm.common import let, whole_text
from edgeline.sources.tables import table

#: Pattern of each kind that is always reported. Possessive quantifiers and the look-behinds at the front change no
#: match; they keep the search linear on very long runs of letters or digits.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Countries by the number of characters in their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
#: What follows a number of known length is no part of it. Those of other countries take all that could belong to them.
IBAN = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())
OTHER_IBAN = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9])"
#: Kinds that need support: pattern, score before the context is read, and words that speak for the kind.
SCORED = {
    "iban": (rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN}|{OTHER_IBAN})", 0.7, r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b"),
    "ssn": (r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, r"(?i)\b(ssn|social security|tax id)\b"),
    "secret": (r"(?<![A-Za-z0-9_])(?:AKIA[A-Z0-9]{16}|(?<=[=:]\x20?[\"']?)[A-Za-z0-9+/_-]{16,}+)(?![A-Za-z0-9_])", 0.3, r"(?i)(password|passwd|secret|token|api.?key|akia)"),
}
KINDS = [*BASE, *SCORED]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right doubled, the digits' sum ends in 0."""
    def total(text: Column) -> Column:
        values = F.transform(F.split(F.reverse(text), ""), lambda d, i: let(d.try_cast("int") * (i % 2 + 1), lambda v: v - F.when(v > 9, 9).otherwise(0)))
        return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0)))

    return let(_digits(match), lambda d: F.length(d).between(12, 19) & (total(d) % 10 == 0))


def _mod97(match: Column) -> Column:
    """Whether an account number's remainder is 1: country and check digits moved to the end, letters as 10 to 35."""
    moved = let(F.replace(match, F.lit(" ")), lambda t: F.concat(F.substr(t, F.lit(5)), F.substring(t, 1, 4)))
    values = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return {"card": _luhn, "iban": _mod97}.get(kind, lambda m: F.lit(True))(match)


def in_parts(items: Column, size: int = 200) -> Column:
    """An array cut into parts. Folds that append to an array copy it each time, so they go part by part."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / size).cast("int")), lambda i: F.slice(items, i * size + 1, F.lit(size)))


def _found(text: Column, kind: str, pattern: str, reach: int) -> Column:
    """Confirmed matches of one kind as structs. The gaps between matches tell where each begins."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    score, words = SCORED[kind][1:] if kind in SCORED else (1.0, None)

    def spans(both: Column) -> Column:
        pairs = F.zip_with(F.slice(both["gaps"], F.lit(1), F.size(both["found"])), both["found"], lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("match")))
        kinds = "struct<kind:string,start:int,end:int,match:string>"

        def step(done: Column, pair: Column) -> Column:
            begin = done["end"] + pair["gap"]
            end = begin + F.length(pair["match"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("end"), F.concat(done["all"], F.array(span)).alias("all"))

        def part(done: Column, some: Column) -> Column:
            start = F.struct(done["end"].alias("end"), F.array().cast(f"array<{kinds}>").alias("all"))
            return let(F.aggregate(some, start, step), lambda new: F.struct(new["end"].alias("end"), F.concat(done["all"], F.array(new["all"])).alias("all")))

        start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{kinds}>>").alias("all"))
        return F.aggregate(let(pairs, lambda p: in_parts(p)), start, part, lambda a: F.flatten(a["all"]))

    def scored(span: Column) -> Column:
        around = F.substr(text, F.greatest(span["start"] + 1 - reach, F.lit(1)), span["end"] - span["start"] + 2 * reach)
        value = F.lit(score) + F.when(around.rlike(words), 0.5).otherwise(0.0) if words else F.lit(score)
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), value.alias("score"))

    both = F.struct(F.split(text, pattern, -1).alias("gaps"), matches.alias("found"))
    held = F.transform(F.filter(let(both, spans), lambda s: _confirmed(kind, s["match"])), scored)
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(pattern), held).otherwise(empty)


def personal_spans(text: Column, least: float = 0.6, reach: int = 40) -> Column:
    """Spans of personal data in a text: ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``.

    The kinds of ``BASE`` are reported wherever they are confirmed. Those of ``SCORED`` need a score of ``least``; words
    that speak for them within ``reach`` characters add to it. They are left out where they overlap a base span.
    Ordered by start, then by kind as listed. The null text has none.
    """
    base = F.concat(*(_found(text, kind, pattern, reach) for kind, pattern in BASE.items()))
    more = F.concat(*(F.filter(_found(text, kind, pattern, reach), lambda s: s["score"] >= least) for kind, (pattern, _, _) in SCORED.items()))
    clear = let(base, lambda b: F.concat(b, F.filter(more, lambda m: ~F.exists(b, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))))
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    order = F.transform(clear, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(order), lambda o: o["span"])


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first is named."""
    def part(done: Column, some: Column) -> Column:
        """Mask the stretch of text that ends with the last of ``some`` spans."""
        upto = F.greatest(done["end"], F.array_max(F.transform(some, lambda s: s["end"])))
        start = F.struct(done["end"].alias("end"), F.array().cast("array<string>").alias("parts"))

        def within(stretch: Column) -> Column:
            def step(now: Column, s: Column) -> Column:
                gap = F.substr(stretch, now["end"] - done["end"] + 1, s["start"] - now["end"])
                parts = F.when(s["start"] >= now["end"], F.concat(now["parts"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))).otherwise(now["parts"])
                return F.struct(F.greatest(now["end"], s["end"]).alias("end"), parts.alias("parts"))

            return F.aggregate(some, start, step, lambda a: F.struct(a["end"].alias("end"), F.concat(done["parts"], F.array(F.array_join(a["parts"], ""))).alias("parts")))

        return let(F.substr(text, done["end"] + 1, upto - done["end"]), within)

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(in_parts(spans), start, part, lambda a: F.concat(F.array_join(a["parts"], ""), F.substr(text, a["end"] + 1)))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document its ``spans`` of personal data and the ``masked`` text.

    A null text counts as empty and has no spans; ids stay as they are, repeated and null ones too.
    """
    found = docs.select("doc_id", whole_text().alias("text")).withColumn("spans", personal_spans(F.col("text")))
    return found.select("doc_id", "spans", masked(F.col("text"), F.col("spans")).alias("masked"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", whole_text().alias("text"))
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
