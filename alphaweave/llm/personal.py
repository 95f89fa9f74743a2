"""Personal data in whole texts: known forms, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
They seed a bootstrap, together with long hexadecimal words, which may be secret keys but also
harmless checksums: the words around them are patterns, and a pattern that nearly always
surrounds identifiers of one kind is confident. It accepts the other number-like words in its
context, whose own contexts count from then on, until no new word is accepted. What confident
patterns surround is personal data too, whatever its form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alphaweave.llm.store import row_key, spare_name, stored

#: Kinds whose form alone gives them away.
FORMS = ("email", "ip", "card", "phone")
#: All kinds; a secret is reported only where its context shows it.
KINDS = (*FORMS, "secret")
SECRET = KINDS.index("secret")

#: A seed pattern needs this many distinct identifiers before it can find others.
LEAST_SUPPORT = 5
#: Confidence from which a pattern's other words count as identifiers.
CONFIDENT = 0.8

_ANY = re.compile(r"[0-9@]")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive forms of the patterns: no digit run is read more than once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: Words that may be identifiers of unknown form.
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
#: Hexadecimal words of 32 and more digits, figures and letters both among them.
_HEX = re.compile(r"(?<![0-9A-Za-z])(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{32,}+(?![0-9A-Za-z])")
_EDGES = ".,;:!?()[]{}<>\"'|*"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_END.match(text, start - 1):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Kind (place in ``FORMS``), start and end of all identifiers of known form, by kind."""
    if not _ANY.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                found.append((3, *m.span()))
    return found


def _words_beside(text: str, at: int, before: bool) -> list[str]:
    """The two whole words before or after a place, or as many as there are."""
    width = 80
    while True:
        part = text[max(0, at - width):at] if before else text[at:at + width]
        words = part.lower().split()
        # The word furthest away may be cut, unless the text ends there.
        if len(words) > 2 or width >= (at if before else len(text) - at):
            return words[-2:] if before else words[:2]
        width *= 2


def _context(text: str, start: int, end: int) -> list[int]:
    """Hashes of the two words before and of the two words after a span, if there are two."""
    out = []
    for side, words in (("<", _words_beside(text, start, True)),
                        (">", _words_beside(text, end, False))):
        if len(words) == 2:
            out.append(xxhash.xxh3_64_intdigest(side + " ".join(words)) - (1 << 63))
    return out


def _mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Known identifiers, long hexadecimal words and other words with three digits or an at
    sign, with their contexts."""
    spans = list(known)
    if _ANY.search(text):
        taken = sorted((a, b) for _, a, b in known)
        i = 0
        for m in _WORD.finditer(text):
            word = m[0].strip(_EDGES)
            start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
            end = start + len(word)
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            clear = i == len(taken) or taken[i][0] >= end
            secret = _HEX.search(word) if clear and len(word) >= 32 else None
            if secret:
                spans.append((SECRET, start + secret.start(), start + secret.end()))
            elif clear and ("@" in word or sum(map(len, _DIGITS.findall(word))) >= 3):
                spans.append((-1, start, end))
    return [{"kind": k, "start": a, "end": b, "patterns": _context(text, a, b),
             "instance": xxhash.xxh3_64_intdigest(text[a:b].lower()) - (1 << 63)}
            for k, a, b in spans]


_SPAN = "struct<kind:int,start:long,end:long>"
_MENTION = "struct<kind:int,start:long,end:long,patterns:array<long>,instance:long>"
_ARROW_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_ARROW_MENTION = pa.struct([*_ARROW_SPAN, ("patterns", pa.list_(pa.int64())),
                            ("instance", pa.int64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, mentions = [], []
        # Texts without a digit or an at sign hold nothing to find.
        any_in = pc.match_substring_regex(batch.column(2), _ANY.pattern).to_pylist()
        for value, hit in zip(batch.column(2), any_in):
            text = value.as_py() if hit else ""
            known = known_forms(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
            mentions.append(_mentions(text, known))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(spans, pa.list_(_ARROW_SPAN)),
             pa.array(mentions, pa.list_(_ARROW_MENTION))], ["key", "doc_id", "known", "mentions"])


def _scanned(documents: DataFrame) -> DataFrame:
    docs = documents.select(row_key().alias("key"), F.col("doc_id").cast("long"),
                            F.coalesce("text", F.lit("")).alias("text"))
    return stored(docs.mapInArrow(
        _scan, f"key long, doc_id long, known array<{_SPAN}>, mentions array<{_MENTION}>"),
        "scanned")


def _learned(mentions: DataFrame) -> DataFrame:
    """Confident patterns: ``pattern``, ``kind`` and ``confidence``.

    ``mentions`` has kind (-1: unknown), patterns and instance; long hexadecimal words have the
    kind of secrets. A pattern's confidence in a
    kind is the mean of its distinct instances' confidences (one doubtful instance is added).
    An unseen instance has none until confident patterns accept it, so that no pattern gains
    from words it has only suspected; it is then as sure as these patterns together: 1 minus
    the product of their doubts.
    """
    edges = stored(mentions.select("kind", "instance", F.explode("patterns").alias("pattern"))
                   .distinct(), "pattern-graph")
    sure = edges.where("kind >= 0").select("instance", "kind").distinct().withColumn(
        "sure", F.lit(1.0))
    unseen = edges.where("kind < 0").select("pattern", "instance")
    size = edges.groupBy("pattern").agg(F.count_distinct("instance").alias("size"))
    links = edges.select("pattern", "instance").distinct()
    doubt = F.product(1 - F.col("confidence"))
    while True:
        patterns = stored(links.join(sure, "instance").groupBy("pattern", "kind").agg(
            F.sum("sure").alias("sure"), F.count("*").alias("support")).where(
            F.col("support") >= LEAST_SUPPORT).join(size, "pattern").select(
            "pattern", "kind", (F.col("sure") / (F.col("size") + 1)).alias("confidence")).where(
            F.col("confidence") >= CONFIDENT), "patterns")
        accepted = stored(unseen.join(patterns, "pattern").groupBy("instance", "kind").agg(
            (1 - doubt).alias("sure")).join(sure, ["instance", "kind"], "left_anti"), "accepted")
        if not accepted.take(1):
            return patterns
        sure = stored(sure.union(accepted), "sure")


def _found_by_context(scanned: DataFrame) -> DataFrame:
    """Spans of unseen identifiers: ``key`` and ``found``."""
    each = scanned.select("key", F.inline("mentions"))
    patterns = _learned(each)
    rows = each.where((F.col("kind") < 0) | (F.col("kind") == SECRET)).select(
        "key", "start", "end", F.explode("patterns").alias("pattern"))
    # A span takes the kind of its surest pattern.
    best = rows.join(patterns, "pattern").groupBy("key", "start", "end").agg(
        F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
    return stored(best.groupBy("key").agg(F.collect_list(
        F.struct("kind", "start", "end")).alias("found")), "found-by-context")


def personal_spans(documents: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id``, ``known`` and ``found``.

    Both are arrays of kind (place in ``KINDS``), start and end in code points: ``known``
    holds the spans of known form, ``found`` those that only their context gives away. A
    null text counts as empty and has none; repeated rows get the same spans each.
    """
    scanned = _scanned(documents)
    return scanned.join(_found_by_context(scanned), "key", "left").select(
        "doc_id", "known", F.coalesce("found", F.array().cast(f"array<{_SPAN}>")).alias("found"))


def redact(documents: DataFrame) -> DataFrame:
    """Replace all personal data in ``text`` by its kind in angle brackets.

    Keeps all rows and columns; a null text stays null.
    """
    scanned = _scanned(documents)
    spans = scanned.join(_found_by_context(scanned), "key", "left").select("key", F.concat(
        "known", F.coalesce("found", F.array().cast(f"array<{_SPAN}>"))).alias("spans"))
    key, found = spare_name(documents, "span_key"), spare_name(documents, "spans")
    spans = stored(spans.where(F.size("spans") > 0).dropDuplicates(["key"]).select(
        F.col("key").alias(key), F.col("spans").alias(found)), "spans")
    place = documents.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(place), batch.column(batch.num_columns - 1)
            concerned, redacted = spans.is_valid(), []
            for text, found in zip(texts.filter(concerned).to_pylist(),
                                   spans.filter(concerned).to_pylist()):
                parts, at = [], 0
                for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], f"<{KINDS[s['kind']]}>"]
                    at = max(at, s["end"])
                redacted.append("".join([*parts, text[at:]]))
            columns = batch.columns[:-1]
            columns[place] = pc.replace_with_mask(texts, concerned, pa.array(redacted, texts.type))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    own = [F.col(f"`{c}`") for c in documents.columns]
    return documents.select(*own, row_key().alias(key)).join(
        spans, key, "left").select(*own, found).mapInArrow(replace, documents.schema)
