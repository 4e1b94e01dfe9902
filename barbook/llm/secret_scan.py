"""Secret scans with an incremental ledger of content-addressed blobs.

Every version of a file is addressed by the SHA-256 of its content. The ledger lists which
blobs were scanned with which version of the rules, and what was found. A scan reads only
blobs that the ledger doesn't have for the current rules, each once however many paths and
versions hold it, and joins the findings back to all of them. Only DataFrame operations
are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm.common import read_table, stored
from barbook.session import checkpoint_dir

#: Changes whenever a rule does, so that old blobs are scanned again.
RULES_VERSION = "1"
#: Kinds in the order in which findings at one place are listed, with their patterns.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
#: Fewest characters of an assigned value.
ASSIGNED_CHARS = 12
#: Findings whose places are put together at once.
BLOCK = 256

SPAN = "struct<start:int,rank:int,kind:string,end:int>"
LEDGER = f"blob_id string, rules_version string, spans array<{SPAN}>"


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _folded(items: Column, nothing: Column, step, of_block=lambda at, block: F.lit(None)) -> Column:
    """(at, parts): ``items`` folded in blocks, so that their results aren't copied once for every item.

    ``step(at, out, item, aid)`` gives the next place and result; each block's result
    begins with ``nothing`` and becomes one of ``parts``. ``aid`` is what ``of_block``
    makes of the block and the place where it begins.
    """
    blocks = _let(items, lambda x: F.transform(F.sequence(F.lit(0), ((F.size(x) - 1) / BLOCK).cast("int")), lambda b: F.slice(x, b * BLOCK + 1, BLOCK)))

    def one_item(aid: Column):
        def moved(so_far: Column, item: Column) -> Column:
            at, out = step(so_far["at"], so_far["out"], item, aid)
            return F.struct(at.alias("at"), out.alias("out"))

        return moved

    def one_block(so_far: Column, block: Column) -> Column:
        begin = F.struct(so_far["at"].alias("at"), nothing.alias("out"))
        folded = _let(of_block(so_far["at"], block), lambda aid: F.aggregate(block, begin, one_item(aid)))
        return _let(folded, lambda r: F.struct(r["at"].alias("at"), F.concat(so_far["parts"], F.array(r["out"])).alias("parts")))

    return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.slice(F.array(nothing), 1, 0).alias("parts")), one_block)


def _spans(text: Column, rank: int, kind: str, pattern: str) -> Column:
    """Places of all matches, left to right without overlap, as characters with an exclusive end.

    Splitting at the pattern gives the gaps between the matches that extraction gives,
    so adding up lengths gives the places.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    nothing = F.array().cast(f"array<{SPAN}>")

    def add(at: Column, out: Column, both: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(both["gap"])
        end = start + F.length(both["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        kept = F.length(F.regexp_extract(both["match"], ASSIGNED, 1)) >= ASSIGNED_CHARS if kind == "assign" else F.lit(True)
        return end, F.when(kept, F.concat(out, F.array(span))).otherwise(out)

    steps = _let(matches, lambda m: F.arrays_zip(m.alias("match"), F.slice(gaps, 1, F.size(m)).alias("gap")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.flatten(_folded(steps, nothing, add)["parts"])).otherwise(nothing)


def secret_spans(text: Column) -> Column:
    """All secrets of a text by start and then kind."""
    return F.array_sort(F.concat(*(_spans(text, k, kind, pattern) for k, (kind, pattern) in enumerate(RULES.items()))))


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_new_blobs(versions: DataFrame, ledger: str, text: str = "text", rules_version: str = RULES_VERSION) -> DataFrame:
    """Scans what the ledger table at ``ledger`` lacks, appends it there, and returns the ledger for these rules.

    A blob without secrets has an empty list. A null text is the empty blob. Blobs that a
    failed run has written are not scanned again; a blob listed twice has the same spans.
    """
    spark = versions.sparkSession
    known = spark.createDataFrame([], LEDGER)
    known.write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules_version") == rules_version)
    blobs = versions.select(blob_id(F.col(text)).alias("blob_id"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    new = blobs.join(known.select("blob_id"), "blob_id", "left_anti").dropDuplicates(["blob_id"])
    new.select("blob_id", F.lit(rules_version).alias("rules_version"), secret_spans(F.col("content")).alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules_version") == rules_version)


def blobs_with_secrets(ledger: DataFrame) -> DataFrame:
    """(secret_blob, secret_spans) once for each blob with findings, stored so that a blob with very many paths can be split in the join."""
    return stored(ledger.where(F.size("spans") > 0).dropDuplicates(["blob_id"]).select(F.col("blob_id").alias("secret_blob"), F.col("spans").alias("secret_spans")), "findings")


def findings_by_path(versions: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """``versions`` with ``secret_spans``: what the ledger has for each row's blob, empty if nothing.

    An existing column of that name, or named ``secret_blob``, is replaced or dropped.
    """
    joined = versions.drop("secret_blob", "secret_spans").join(blobs_with_secrets(ledger), blob_id(F.col(text)) == F.col("secret_blob"), "left").drop("secret_blob")
    return joined.withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(f"array<{SPAN}>")))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, and spans that overlap as one, replaced by ``mark``."""

    def piece(at: Column, block: Column) -> Column:
        # The text of a block's spans, so that no span is looked up from the text's beginning.
        return F.struct(at.alias("at"), F.substring(text, at + 1, F.greatest(F.lit(0), F.element_at(block, -1)["start"] - at)).alias("text"))

    def step(at: Column, out: Column, span: Column, near: Column) -> tuple[Column, Column]:
        gap = F.substring(near["text"], at - near["at"] + 1, span["start"] - at)
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.concat(out, gap, F.lit(mark))).otherwise(out)

    whole = _let(_folded(spans, F.lit(""), step, piece), lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def new_ledger(spark: SparkSession) -> str:
    """The path of an empty ledger in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex[:12]}"


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, and their places as kind:start:end."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = scan_new_blobs(docs, ledger or new_ledger(spark))
    spans = F.col("secret_spans")
    listed = F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    ids = docs.select("doc_id", blob_id(F.col("text")).alias("blob"))
    told = ids.join(blobs_with_secrets(known), F.col("blob") == F.col("secret_blob"), "left").withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(f"array<{SPAN}>")))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return told.select("doc_id", *map(count, RULES), F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans"))
