"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written to shared storage before the next begins, so a failure repeats one stage
at most. All but the last return the columns of ``documents``.

1. Poor documents are dropped by a quality score.
2. Of near duplicates one document stays.
3. Passages of over 50 words that occur more than once are cut out.
4. Sources are mixed to target weights and put in training order.
5. Texts are encoded to token ids.
"""

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.bpe import encode_and_decode
from rivulet.llm.mixing import cyclic_schedule, training_order
from rivulet.llm.quality import without_poor_documents
from rivulet.llm.repeats import WORDS, without_repeats
from rivulet.llm.simhash import without_near_duplicates
from rivulet.llm.support import saved, tokenizer_dir
from rivulet.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_repeats(docs, WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return training_order(docs, cyclic_schedule(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    coded = encode_and_decode(docs, f"{tokenizer_dir()}/word_bpe_49k.json")
    return coded.select("doc_id", "lang", "source", "ids", "decoded")


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
