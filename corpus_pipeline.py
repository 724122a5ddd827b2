"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, the last one
the packed pieces. ``run`` writes every stage to the shared checkpoint folder and reads it back, so
a lost executor costs one stage at most."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.llm import exact, langid, mixing, packing, simhash
from flowguard.llm.common import documents, write_scratch


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, or torn between languages.
    If no document names its language, there is nothing to learn from and all with letters stay."""
    model = langid.train_language_model(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    found = langid.predict_language(spark, model)(docs["text"])
    return docs.filter((found["lang"] != langid.UNDETERMINED) & (found["score"] >= 0.5))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order documents by schedule; ``mix_position`` keeps the order for packing."""
    return mixing.mix_documents(docs, position="mix_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.tokenizer_path(None, "word_bpe_49k.json"), position="mix_position")


STAGES = [
    ("identify language", keep_identified_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
