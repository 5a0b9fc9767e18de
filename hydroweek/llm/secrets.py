"""Secret scans that read assignments.

Beside well-known forms (a password or token with its value, access key ids, long
hexadecimal strings), texts are read as source code or configuration: assignments give
pairs of a name and a literal, names that stand for earlier literals are resolved, and
every literal is scored by the names it is assigned to. So ``x = "hunter-22"`` is found
where ``db_password = x`` follows.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of, schema_of, text_slices
from hydroweek.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words that come before a name, not a type after it, and words that begin a block, not a declaration.
MODIFIERS = frozenset("auto char const def export final let local my mut private public readonly return set static String "
                      "val var".split())
BLOCKS = frozenset("default do else finally try".split())

# name = value, name: value, name := value, "name" => value; a value is made of literals and
# names joined by +. Two words before = are a type and a name, or in Go a name and its type.
NAME = r"[A-Za-z_$][\w$.-]*"
CAPITALISED = r"[A-Z](?=\w*[a-z])\w*+"
GO_TYPE = rf"(?:\*|\[\d*\]|map\[[^\[\]\n]*+\])*(?:(?P<basic>string|byte|rune|any|error)\b|(?:\w++\.)?{CAPITALISED})"
TARGET = re.compile(rf"""(?<![\w$.-])(?P<go>(?<=var[ \t])|(?<=const[ \t])(?=[a-z]))?(?P<name>{NAME})"""
                    rf"""(?:["'\]]*(?:\?(?=:))?[ \t]*(?::=|=>|[:=](?![:=]))|[ \t]+(?P<type>{GO_TYPE})[ \t]*=(?![:=>]))"""
                    r"[ \t]*", re.ASCII)

# What follows "name:" in a declaration with a type: well-known types or capitalised ones, then =.
# Without a space before =, a capitalised word may as well be a value that ends in =.
BASIC = (r"(?:str|string|bytes?|bytearray|char|any|object|unknown|undefined|null|int|float|bool|boolean|number|list|dict|"
         r"tuple|set|[iu](?:8|16|32|64|128|size))(?![\w$-])")
ARGUMENTS = r"[\[<(][^\[\]<>()\n]*+[\])>]"
for _ in range(3):
    ARGUMENTS = rf"[\[<(](?:[^\[\]<>()\n]++|{ARGUMENTS})*+[\])>]"
PATH = r"(?:&(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?(?:(?!self\b|this\b)\w++(?:\.|::))*+"
PART = rf"""["']?{PATH}(?:{BASIC}|{CAPITALISED})(?:{ARGUMENTS})*+[?"']*"""
MORE = rf"(?:[ \t]*[|&][ \t]*{PART})*+"
TYPED = re.compile(rf"""(?:["']?{PATH}{BASIC}(?:{ARGUMENTS})*+[?"']*{MORE}[ \t]*|{PART}{MORE}[ \t]+)=(?![=>])[ \t]*(?=\S)""",
                   re.ASCII)
OPERAND = re.compile(rf"""(?P<quote>["'`])(?P<literal>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)"""
                     rf"""|(?P<name>{NAME})(?![\w$("'])|(?P<bare>[^\s"'`,;(){{}}\[\]]+)""", re.ASCII)
PLUS = re.compile(r"[ \t]*\+[ \t]*")

# How much a word in a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "private": 0.7, "pass": 0.7, "auth": 0.6, "key": 0.5, "signature": 0.5,
}
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
PLACEHOLDER = re.compile(r"(?i)^(?:\$\{.*|\{\{.*|<.*>|%.*%|x+|\*+|true|false|null|none|undefined|your[-_ ].*|change[-_]?me|"
                         r"example.*|placeholder.*|todo.*)$")

# Small and large letters, digits, others, and blanks among them.
KINDS_OF_CHARACTERS = [re.compile(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]", r"\s")]
BLANK = 1 << 4
HEAD = 20


def name_weight(name: str) -> float:
    """0 to 1: how sensitive the words of a name are together."""
    harmless = 1.0
    for word in NAME_WORDS.findall(name):
        harmless *= 1 - SENSITIVE.get(word.lower(), 0.0)
    return 1 - harmless


@dataclass
class Joined:
    """What tells a secret from other text in one or more literals, whatever their number."""

    size: float
    counts: np.ndarray  # of characters, by the last byte of their code
    kinds: int  # of characters, as bits
    head: str
    last: str

    @classmethod
    @lru_cache(maxsize=10_000)
    def of(cls, literal: str) -> Joined:
        codes = np.frombuffer(literal.encode("utf-32-le", "surrogatepass"), np.uint8)[::4]
        kinds = sum(1 << i for i, kind in enumerate(KINDS_OF_CHARACTERS) if kind.search(literal))
        return cls(len(literal), np.bincount(codes, minlength=256), kinds, literal[:HEAD], literal[-1:])

    def __add__(self, other: Joined) -> Joined:
        size, counts = self.size + other.size, self.counts + other.counts
        if size > 1 << 40:  # only shares count from here on
            size, counts = size / 2, counts / 2
        return Joined(size, counts, self.kinds | other.kinds, (self.head + other.head)[:HEAD], other.last or self.last)

    def weight(self) -> float:
        """0 to 1: how much it looks like a generated or chosen secret, not prose or a placeholder."""
        shown = self.head if self.size <= HEAD else self.head + self.last
        if self.size < 6 or self.kinds & BLANK or PLACEHOLDER.match(shown):
            return 0.0
        shares = self.counts[self.counts > 0] / self.size
        return min(1.0, float(-(shares * np.log2(shares)).sum()) / 4 + 0.15 * (self.kinds.bit_count() - 1))


def literal_weight(literal: str) -> float:
    return Joined.of(literal).weight()


@dataclass
class Assignment:
    """Literals that a name stands for: those in its own value, and those of earlier assignments."""

    spans: list[tuple[int, int]]
    earlier: dict[int, None]  # in the order of their first use
    joined: Joined | None = None  # of all of them, if it is needed


def assigned_secrets(text: str, threshold: float) -> list[tuple[str, int, int]]:
    """Spans of literals whose score, by name and by literal, reaches ``threshold``.

    Takes time in proportion to the text: a name that stands for earlier names refers to them.
    """
    if "=" not in text and ":" not in text:
        return []
    made: list[Assignment] = []
    constants: dict[str, int] = {}
    secret = []

    def joined(number: int) -> Joined:
        """What is known of an assignment's literals. Earlier assignments come first, so none waits for another."""
        waiting = [number]
        while waiting:
            one = made[waiting[-1]]
            open_ = [i for i in one.earlier if made[i].joined is None]
            if one.joined is None and open_:
                waiting += open_
                continue
            if one.joined is None:
                parts = [made[i].joined for i in one.earlier]
                if one.spans or not parts:
                    parts.append(Joined.of("".join(text[a:b] for a, b in one.spans)))
                one.joined = reduce(Joined.__add__, parts)
            waiting.pop()
        return made[number].joined

    label, value = "", 0  # the last target and where its value begins
    for target in TARGET.finditer(text):
        if target.start() < value:  # within a type
            continue
        name, at = target["name"], target.end()
        words = name
        if target["type"]:
            if target["go"] is not None or target["basic"]:
                words = f"{name} {target['type']}"
            if name in MODIFIERS or words == name:
                name = words = target["type"]
        elif text[target.end("name"):at].strip(" \t?") == ":" and name not in BLOCKS:
            if typed := TYPED.match(text, at):
                words, at = text[target.start():typed.end()], typed.end()
        # In "a: b = value", b is a type of any name or a variable: the value counts for both.
        if target.start() == value:
            words = f"{label} {words}"
        label, value = name, at
        found = Assignment([], {})
        while operand := OPERAND.match(text, at):
            if operand["literal"] is not None:
                found.spans.append(operand.span("literal"))
            elif operand["name"] and operand["name"] in constants:
                found.earlier[constants[operand["name"]]] = None
            else:
                found.spans.append(operand.span())
            more = PLUS.match(text, operand.end())
            if not more:
                break
            at = more.end()
        constants[name] = len(made)
        made.append(found)
        weight = name_weight(words)
        if weight >= threshold and weight * joined(len(made) - 1).weight() >= threshold:
            secret.append(len(made) - 1)
    # What a secret refers to is secret, too, and lies before it.
    marked = bytearray(len(made))
    for number in secret:
        marked[number] = 1
    found = set()
    for number in range(len(made) - 1, -1, -1):
        if marked[number]:
            found.update(made[number].spans)
            for i in made[number].earlier:
                marked[i] = 1
    return [("literal", a, b) for a, b in sorted(found) if a < b]


def outside(spans: list[tuple[str, int, int]], known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The spans that don't lie within a known one."""
    starts = sorted((a, b) for _, a, b in known)
    reach = list(accumulate((b for _, b in starts), max))
    held = [bisect_right(starts, (x[1], sys.maxsize)) for x in spans]
    return [x for x, i in zip(spans, held) if not i or reach[i - 1] < x[2]]


def find_secrets(text: str, threshold: float = 0.5) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind. Offsets count code points.

    Literals that lie within a well-known form aren't reported again.
    """
    spans = [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(keyword in lower for keyword in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += outside(assigned_secrets(text, threshold), spans)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with each stretch covered by spans replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame, threshold: float = 0.5, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``carry``, ``secrets`` (kind, start, end) and ``redacted`` text
    of every document.

    A null text counts as an empty one and has no secrets.
    """
    docs = documents_of(docs, carry)
    kept = ["doc_id", *carry]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            found = [find_secrets(text, threshold) for text in texts]
            spans = [[dict(zip(("kind", "start", "end"), x)) for x in row] for row in found]
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, kept), pa.array(spans, pa.list_(span)),
                 pa.array(map(redact, texts, found), pa.string())], [*kept, "secrets", "redacted"])

    return docs.mapInArrow(scan, f"{schema_of(docs, kept)}, secrets array<struct<kind:string,start:int,end:int>>, "
                                 "redacted string")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    spans = F.col("secrets")

    def listed(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda x: x["kind"] != "literal")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(spans).alias("spans"), number("literal"))
