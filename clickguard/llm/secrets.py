"""Secrets in text: fixed patterns, and strings that zstandard can't compress.

Assignments to names such as ``token``, access key ids and long hexadecimal strings are
found by pattern. Other strings are candidates if they stand near a sensitive word. Each is
judged by its novelty, the bytes it adds to the compressed text around it, under a
dictionary of identifiers: words and names cost little, random keys as much as any random
string of their length and alphabet.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = re.compile(r"(?i)passw|secret|token|api_?key")
KINDS = ("assign", "access", "hex", "novel")

#: Words near which an unknown string may be a secret. The names of assignments count within longer words too.
SENSITIVE = re.compile(
    r"(?i)password|passwd|secret|token|api[ _-]?key"
    r"|(?<![^\W_])(?:auth[^\W_]*|bearer|credentials?|private|signing|signature|session|cookie|passphrase|pin|licen[cs]e[ _-]?key|access[ _-]?key|client[ _-]?id)(?![^\W_])"
)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Where a run of characters begins that is long enough for one.
RUN = re.compile(r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_-]{16})")
REACH = 60
CONTEXT = 200
#: Random strings that a candidate is compared with, and how many standard deviations below their mean it may be.
SAMPLES = 12
SPREAD = 2.5
#: Longer strings add little more than their entropy, whatever the text around them.
LONG = 1_000
#: Common parts of identifiers, to prime the compressor.
IDENTIFIERS = (
    "accessAccountActionAddressApiAppArrayAuthBaseBearerBodyBufferBuildByteCacheCallbackClassClientCodeColumnCommonConfig"
    "ConnectionContainerContentContextControllerCookieCountCreateCredentialDataDatabaseDateDefaultDeleteElementEntryErrorEvent"
    "ExceptionFactoryFieldFileFilterFunctionGetGroupHandlerHeaderHostHttpIdImageIndexInfoInputInstanceIntegerInterfaceItemKey"
    "LengthListLoaderLocalManagerMapMessageMethodModelModuleNameNodeNumberObjectOptionOutputPageParameterParentPasswordPathPort"
    "PrivateProcessProjectPropertyProviderPublicQueryReaderRecordRequestResourceResponseResultReturnRootSchemaScopeSecretServer"
    "ServiceSessionSettingSignatureSizeSourceStartStateStatusStreamStringSystemTableTargetTaskTestTextThreadTimeTimestampToken"
    "TypeUpdateUploadUrlUserUtilValueVersionViewWindowWorkerWriterhttps://www.example.com/0123456789abcdefghijklmnopqrstuvwxyz"
)


class Novelty:
    """Marginal compressed size under the identifier dictionary."""

    def __init__(self) -> None:
        words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.pack = zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False, write_checksum=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        """Bytes that the span adds to those of the text around it, for each of its characters."""
        before, after = text[max(0, start - CONTEXT) : start].encode(), text[end : end + CONTEXT].encode()
        whole = len(self.pack.compress(before + after + text[start:end].encode()))
        return (whole - len(self.pack.compress(before + after))) / (end - start)

    def is_random(self, text: str, start: int, end: int) -> bool:
        """Whether the span adds as much as random letters and digits of its alphabet would in its place."""
        span = text[start:end]
        letters = alphabet(span)
        own, filled = self(text, start, end), sum(c.isalnum() for c in span)
        if own < 0.97 * math.log2(len(letters)) / 8 * filled / len(span):
            return False
        if len(span) > LONG:
            return True
        draw, before, after = random.Random(len(span)), text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
        others = []
        for _ in range(SAMPLES):
            other = "".join(draw.choice(letters) if c.isalnum() else c for c in span)
            others.append(self(before + other + after, len(before), len(before) + len(span)))
        mean = sum(others) / SAMPLES
        return own >= mean - SPREAD * max(1 / len(span), math.sqrt(sum((x - mean) ** 2 for x in others) / (SAMPLES - 1)))


def alphabet(span: str) -> str:
    """The letters and digits that a random string like this one is made of."""
    kinds = [string.digits + "abcdef", string.digits + "ABCDEF", string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase]
    own = {c for c in span if c.isalnum()}
    return next((kind for kind in kinds if own <= set(kind)), string.digits + string.ascii_letters)


def find_secrets(text: str, novelty: Novelty) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in characters, by start and then kind."""
    found = []
    if NAMES.search(text):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    covered = bytearray(len(text)) if found else b""
    for start, end, _ in found:
        covered[start:end] = b"\1" * (end - start)
    last = 0  # each part of the text is searched once, however many sensitive words stand near it
    for word in SENSITIVE.finditer(text):
        reach = word.end() + REACH + 1
        for run in RUN.finditer(text, max(last, word.start() - REACH), reach + 15):
            m = CANDIDATE.match(text, run.start())
            if m and covered.find(1, *m.span()) < 0 and novelty.is_random(text, *m.span()):
                found.append((*m.span(), "novel"))
        last = max(last, reach)
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _joined(found: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    novelty = Novelty()
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for text in batch.column(1):
            found = find_secrets(text.as_py() or "", novelty)
            base = [x for x in found if x[2] != "novel"]
            values = [*(sum(x[2] == kind for x in found) for kind in KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(found)]
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        names = ["n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", *names])


def secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``doc_id, text``: counts by kind, ``spans`` as comma-joined ``kind:start:end``
    (characters, end exclusive), and ``base_sha256``, a digest of the spans found by pattern.

    Spans of different patterns may overlap; novel strings never overlap another. Null texts
    count as empty. Other columns are not read. The time for a text grows with its length.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_scan, schema)
