"""Finds and masks personal data with weakly supervised span labelling.

Patterns propose spans. Five labelers, none of them reliable alone, then vote
on each: its format, words that announce such data, the signs around it, its
mix of characters, and a gazetteer of given names and words for streets. Expectation-maximisation over the counts of vote
patterns estimates how far each labeler can be trusted, and the votes weighted
so train the classifier that decides. All work on texts is done by built-in
functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import settled

#: Given names common in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alice", "Andreas", "Anna", "Antonio", "Barbara", "Carlos", "Carmen", "Charles", "Christine", "Claude", "Daniel", "David",
    "Elena", "Elizabeth", "Emily", "Emma", "François", "Francisco", "Hans", "Isabel", "Jacques", "James", "Jean", "Jennifer",
    "John", "José", "Juan", "Julia", "Karin", "Klaus", "Laura", "Linda", "Louis", "Lucía", "Luis", "Manuel", "Maria", "María",
    "Marie", "Mark", "Mary", "Michael", "Miguel", "Monika", "Nathalie", "Nicolas", "Olivia", "Patricia", "Paul", "Peter",
    "Philippe", "Pierre", "Robert", "Sabine", "Sarah", "Sophie", "Stefan", "Susan", "Susanne", "Thomas", "Ursula", "William",
    "Wolfgang")
#: Words for streets that stand before a name, after it, or end it.
STREETS_BEFORE = ("rue", "avenue", "boulevard", "calle", "avenida", "plaza")
STREETS_AFTER = ("Street", "St", "Road", "Rd", "Avenue", "Ave", "Lane", "Drive", "Boulevard", "Square")
STREET_ENDINGS = ("straße", "strasse", "weg", "platz", "gasse", "allee")
_TITLES = r"(?:Mrs?|Ms|Dr|Prof|Herrn?|Frau|Mme|Monsieur|Madame|Señora?)\.?\x20"
_GIVEN = rf"(?:{'|'.join(GIVEN_NAMES)})(?!\p{{L}})"
_NAME = r"\p{Lu}[\p{L}'’-]++"

# A start is tried only where a run of its characters begins or the last match ended, and
# runs are never given back, so that long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Parts joined by - or _ may also be an address of a page, so these need small and capital letters.
    "secret": (r"(?:(?<![A-Za-z0-9_-])(?=[a-z0-9_-]*+[A-Z])(?=[A-Z0-9_-]*+[a-z])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+"
               r"|(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+)"),
    # Both begin with a quick look at one character, which most places in a text fail.
    "name": rf"(?=[A-Z])(?<!\p{{L}})(?:{_TITLES}{_NAME}(?:\x20{_NAME}){{0,2}}|(?={_GIVEN}){_NAME}(?:\x20{_NAME}){{1,2}})",
    "address": (rf"(?=[0-9A-Zacp])(?<![\p{{L}}0-9])(?:[0-9]{{1,5}}(?:\x20(?:{_NAME}\x20){{1,3}}?(?:{'|'.join(STREETS_AFTER)})(?!\p{{L}})"
                rf"|,?\x20(?i:{'|'.join(STREETS_BEFORE)})\x20(?:\p{{Ll}}{{1,3}}\x20){{0,2}}{_NAME})"
                rf"|(?:[Cc]alle|[Aa]venida|[Pp]laza)\x20(?:\p{{Ll}}{{1,3}}\x20){{0,2}}{_NAME},?\x20[0-9]{{1,5}}"
                rf"|[A-Z]\p{{Ll}}{{2,30}}(?:{'|'.join(STREET_ENDINGS)})\x20[0-9]{{1,5}})"),
}
#: A text without this holds no such span.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BASE = ("email", "ip", "card", "phone")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_KEY_FORMATS = r"^(?:[A-Z]{4}[0-9A-Z]{16}|[0-9a-f]{16,}|(?:[A-Za-z]{2,8}[_-]){1,3}[0-9A-Za-z]{16,})$"
_ANNOUNCES = (r"(?i)(?:password|passwort|contraseña|mot de passe|token|secret|key|login|e-?mail|phone|tel|fax|call|"
              r"mobile|card|karte|carte|tarjeta|account|server|host|ip|name|contact|dear|address|anschrift|adresse|dirección|nombre|nom)"
              r"\W{0,6}$")
FEATURES = ("format", "words", "signs", "mix", "gazetteer", "kind", "size")
LABELERS = FEATURES[:5]
_NOTHING = "array<struct<value:string,before:string>>"


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits' check sum is a multiple of ten."""
    each = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether a match is well formed beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False),
            "phone": F.length(digits).between(8, 15), "secret": value.rlike(_KEY_FORMATS),
            "name": value.rlike(r"\p{L}{2,}\.?\x20\p{L}{2,}"), "address": value.rlike("[0-9]")}[kind]


def _listed(kind: str, value: Column) -> Column:
    """Whether the gazetteer knows a part of a match."""
    return {"name": F.arrays_overlap(F.split(value, r"[\x20-]"), F.array(*map(F.lit, GIVEN_NAMES))),
            "address": F.lit(True)}.get(kind, F.lit(False))


def _placed(pieces: Column) -> Column:
    """Matches and the text before each, with their places in the whole text."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)").alias("out"))

    def step(s: Column, piece: Column) -> Column:
        first = s["at"] + F.length(piece["before"])
        last = first + F.length(piece["value"])
        found = F.struct(first.alias("start"), last.alias("end"), piece["value"].alias("value"), F.substring(piece["before"], -24, 24).alias("before"))
        return F.struct(last.alias("at"), F.concat(s["out"], F.array(found)).alias("out"))

    return F.aggregate(pieces, start, step, lambda s: s["out"])


def _described(kind: str, span: Column) -> Column:
    """A span with its votes (yes, no or none) and features as text."""
    value, before = span["value"], span["before"]
    vote = lambda yes, no: F.when(yes, "yes").when(no, "no").otherwise("none")
    distinct = F.size(F.array_distinct(F.split(value, "")))
    return F.struct(
        F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
        vote(_holds(kind, value), ~_holds(kind, value)).alias("format"),
        vote(before.rlike(_ANNOUNCES), F.lit(False)).alias("words"),
        vote(before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[/#]$")).alias("signs"),
        vote(distinct >= 7, distinct <= 3).alias("mix"),
        vote(_listed(kind, value), F.lit(False)).alias("gazetteer"),
        F.least(F.length(value) / 8, F.lit(8)).cast("int").cast("string").alias("size"))


def _candidates(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: everything the patterns propose."""
    text = F.col("text")
    asks = lambda kind: text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]" if kind != "name" else rf"(?=[A-Z])(?:{_GIVEN}|{_TITLES})")
    hits = texts.select("doc_id", "text", *(F.when(asks(kind), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(kind)
                                            for kind, pattern in PATTERNS.items()))
    pieces = hits.select("doc_id", *(
        F.when(F.size(kind) > 0, F.zip_with(kind, F.slice(F.split("text", pattern, -1), F.lit(1), F.size(kind)),
                                           lambda value, before: F.struct(value.alias("value"), before.alias("before"))))
        .otherwise(F.expr(f"cast(array() as {_NOTHING})")).alias(kind) for kind, pattern in PATTERNS.items()))
    placed = pieces.select("doc_id", *(_placed(F.col(kind)).alias(kind) for kind in PATTERNS))
    return placed.select("doc_id", F.concat(*(F.transform(kind, lambda s: _described(kind, s)) for kind in PATTERNS)).alias("spans"))


def estimate_trust(patterns: Iterable[tuple[tuple[str, ...], int]], rounds: int = 50) -> dict[tuple[str, ...], float]:
    """Chance that spans with a vote pattern are personal data, by
    expectation-maximisation over (votes of the LABELERS, count).

    Each labeler starts as right more often than wrong; its rates of each vote
    among real and other spans are then fitted to how it agrees with the rest.
    """
    counts = dict(patterns)
    rates = [{vote: {True: p, False: q} for vote, p, q in (("yes", .6, .2), ("no", .1, .5), ("none", .3, .3))} for _ in LABELERS]
    share, belief = 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            real, other = (math.prod(r[v][y] for r, v in zip(rates, votes)) * (share if y else 1 - share) for y in (True, False))
            belief[votes] = real / (real + other)
        total = sum(counts.values())
        real = sum(belief[v] * n for v, n in counts.items())
        share = (real + 1) / (total + 2)
        for k, rate in enumerate(rates):
            for vote in rate:
                for y, of in ((True, real), (False, total - real)):
                    seen = sum((belief[v] if y else 1 - belief[v]) * n for v, n in counts.items() if v[k] == vote)
                    rate[vote][y] = (seen + 1) / (of + 3)
    return belief


def train_classifier(rows: list[tuple[tuple[str, ...], int]]) -> tuple[float, list[dict[str, float]]]:
    """Log-odds at the outset and for each value of each of the FEATURES, from
    (features, count) with the labelers' votes first."""
    by_votes: dict[tuple[str, ...], int] = {}
    for features, n in rows:
        by_votes[features[:len(LABELERS)]] = by_votes.get(features[:len(LABELERS)], 0) + n
    belief = estimate_trust(by_votes.items())
    real = sum(belief[f[:len(LABELERS)]] * n for f, n in rows)
    other = sum(n for _, n in rows) - real
    tables = []
    for k in range(len(FEATURES)):
        values = {f[k] for f, _ in rows}
        seen = {v: (sum(belief[f[:len(LABELERS)]] * n for f, n in rows if f[k] == v), sum(n for f, n in rows if f[k] == v)) for v in values}
        tables.append({v: math.log((yes + 1) / (real + len(values)) / ((n - yes + 1) / (other + len(values)))) for v, (yes, n) in seen.items()})
    return math.log((real + 1) / (other + 1)), tables


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every text, as character spans with exclusive ends.

    E-mail and IP addresses, card numbers that pass their check sum and
    international phone numbers are always reported (``base``); long keys and
    passwords, names of persons and street addresses where the trained
    classifier finds them likelier than not.
    Returns ``doc_id`` and ``spans`` (kind, start, end, base), by kind in the
    order of PATTERNS, then by start. Null texts are empty; repeated rows give
    repeated results and an empty table none; other columns are ignored.
    """
    found = settled(_candidates(documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))), "personal-data")
    # Votes and features take few values, so their combinations are few at any size.
    seen = found.select(F.explode("spans").alias("s")).groupBy(*(F.col(f"s.{f}").alias(f) for f in FEATURES)).count().collect()
    start, tables = train_classifier([(tuple(r[f] for f in FEATURES), r["count"]) for r in seen]) if seen else (0.0, [{"": 0.0}] * len(FEATURES))
    lookups = [F.create_map(*(F.lit(x) for pair in sorted(t.items()) for x in pair)) for t in tables]
    likely = lambda s: F.lit(start) + sum((F.coalesce(F.element_at(m, s[f]), F.lit(0.0)) for f, m in zip(FEATURES, lookups)), F.lit(0.0)) > 0
    base = lambda s: s["kind"].isin(*BASE) & (s["format"] == "yes")
    kept = F.filter("spans", lambda s: base(s) | (~s["kind"].isin(*BASE) & likely(s)))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                                      base(s).alias("base"))).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with each span replaced by its kind in brackets. Columns
    and rows stay; rows without an id keep their text."""
    found = find_personal_data(documents.where(F.col(doc_id).isNotNull()), doc_id, text).where(F.size("spans") > 0)
    found = found.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), F.struct(F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("spans")).alias("found"))
    # The row travels as one column, so its own names clash with nothing.
    rows = documents.select(F.col(doc_id).alias("key"), F.struct(*documents.columns).alias("row"))
    whole = F.col("row")[text]
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))
    step = lambda s, x: F.when(x["start"] < s["at"], F.struct(s["kept"].alias("kept"), F.greatest(s["at"], x["end"]).alias("at"))).otherwise(
        F.struct(F.concat(s["kept"], F.substring(whole, s["at"] + 1, x["start"] - s["at"]), F.lit("["), x["kind"], F.lit("]")).alias("kept"), x["end"].alias("at")))
    masked = F.aggregate("found.spans", start, step, lambda s: F.concat(s["kept"], F.substring(whole, s["at"] + 1, F.length(whole))))
    kept = {name: F.col("row")[name] for name in documents.columns} | {text: F.when(F.col("found").isNotNull(), masked).otherwise(whole)}
    return rows.join(found, "key", "left").select(*(column.alias(name) for name, column in kept.items()))
