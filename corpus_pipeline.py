"""Turn raw documents into packed training sequences: filter by quality and toxicity, deduplicate, then pack.

Each stage takes the session, the previous stage's output and the corpus directory, from which it reads only
``labels``. Every stage except the last preserves its input schema, including any extra columns.

Documents are keyed by ``doc_id``. The first stage drops rows with a null ID, rows with no words, and all rows that
share an ID with a rejected row. Near-duplicate removal keeps one row per ID. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, struct

from tablehaul.functions.names import quote
from tablehaul.llm import jobs
from tablehaul.llm.jaccard import jaccard_join
from tablehaul.llm.packing import pack_documents
from tablehaul.llm.quality import classify_quality
from tablehaul.llm.support.workspace import Workspace, materialise_durable
from tablehaul.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose perplexity is within the threshold for their language."""
    quality_df = classify_quality(docs, jobs.read_trusted_ids(spark, sf_dir))
    passed_ids_df = (
        quality_df.groupBy("doc_id").agg(F.min("kept").alias("kept")).filter("kept")
    )
    return _filter_by_doc_ids(docs, passed_ids_df)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a lexicon model on the labelled documents and keep documents scoring below the toxicity threshold."""
    model = train_toxicity(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.filter(model.assessment(spark)["score"] < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per connected component, using a 0.8 Jaccard threshold on five-word shingles."""
    canonical_ids_df = jaccard_join(docs, width=5, threshold=0.8).filter(
        "doc_id = component_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("row.text"))
    )
    canonical_df = _filter_by_doc_ids(docs, canonical_ids_df).select(
        "doc_id", struct("*").alias("row")
    )
    return (
        canonical_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and positions in packed sequences of up to 4096 tokens."""
    return pack_documents(
        docs, jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materialising each result in the scratch directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            workspace.drop(previous_docs)
        return materialise_durable(final_stage(spark, docs, sf_dir), final_stage_name)


def _filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    return docs.join(ids_df.select("doc_id"), "doc_id", "left_semi").select(
        *map(quote, docs.columns)
    )
