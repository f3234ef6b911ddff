"""Jobs that run the operators on a stored corpus with production settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
Classifiers exclude a fixed fraction of ids from training and mark them ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, size, substr

from lakewarden.frames import materialize
from lakewarden.llm.chat import digest_conversations, format_conversations
from lakewarden.llm.embedding_dedup import find_embedding_duplicates
from lakewarden.llm.language import LanguageModel, fit_language, identify_language
from lakewarden.llm.mixing import cyclic_weights, mix_sources, word_ratio, word_count
from lakewarden.llm.near_duplicates import find_near_duplicates
from lakewarden.llm.neighbours import find_nearest_neighbours
from lakewarden.llm.packing import pack_documents, explode_pieces
from lakewarden.llm.quality import fit_quality, score_quality
from lakewarden.llm.tokens import Tokenizer, count_tokens
from lakewarden.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from lakewarden.llm.training import collect_labelled_sample
from lakewarden.storage import join_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 1
TOKEN_LIMIT = 4096
DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_SCALE, MAX_EPOCHS = 1.5, 2
QUERY_EVERY, NEIGHBOURS = 20, 20

# (num_folds, remainder): an id is held out if crc32(str(id)) % num_folds == remainder.
LANGUAGE_FOLD = TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those exceeding the context length."""
    documents_df = read_table(spark, data_dir, "documents")
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts_df = count_tokens(documents_df, Tokenizer(COUNTING_TOKENIZER))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and extract its highest-scoring toxic sentence."""
    documents_df = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(documents_df, train_toxicity_model(spark, data_dir))
    worst_span = expr(
        "array_max(transform(offending, s -> struct(s.score, s.start, s.length)))"
    )
    return scored_df.select(
        *_prediction_columns(TOXICITY_FOLD),
        "n_sentences",
        size("offending").alias("n_offending"),
        substr("text", worst_span["start"] + 1, worst_span["length"]).alias(
            "worst_sentence"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(QUALITY_FOLD)
    )
    model = fit_quality(collect_labelled_sample(documents_df, labels_df, "quality"))
    return score_quality(documents_df, model).select(
        *_prediction_columns(QUALITY_FOLD), "saving"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, and mark one per group as kept."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    documents_df = read_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        documents_df, train_language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id", _is_held_out(LANGUAGE_FOLD), "lang_pred", "score"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and mark one per group as kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    metrics_df = with_size_and_quality(read_table(spark, data_dir, "documents"))
    sizes_df = materialize(
        metrics_df.select("doc_id", "source", "size", "quality"), "document-sizes"
    )
    return build_mixture(sizes_df).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % QUERY_EVERY == 0)
    return find_nearest_neighbours(embeddings_df, queries_df, NEIGHBOURS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return the position of each piece."""
    return pack_into_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def compute_chat_digests(conversations_df: DataFrame) -> DataFrame:
    """Format conversations into training windows, and compute a digest per conversation."""
    windows_df = format_conversations(conversations_df, Tokenizer(CHAT_TOKENIZER))
    return digest_conversations(windows_df, as_formatted=True)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = documents_df.filter(~_is_held_out(LANGUAGE_FOLD))
    return fit_language(collect_labelled_sample(documents_df, labels_df, "lang"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(TOXICITY_FOLD)
    )
    return fit_toxicity(
        collect_labelled_sample(
            read_table(spark, data_dir, "documents"), labels_df, "toxic"
        )
    )


def with_size_and_quality(documents_df: DataFrame) -> DataFrame:
    """Add each document's ``size`` in words and the ``quality`` score used for sampling."""
    sized_df = documents_df.withColumn("size", word_count(col("text")))
    return sized_df.withColumn("quality", word_ratio(col("text"), col("size")))


def build_mixture(metrics_df: DataFrame) -> DataFrame:
    weights = cyclic_weights(metrics_df, SOURCE_WEIGHTS)
    return mix_sources(metrics_df, weights, scale=MIXTURE_SCALE, max_epochs=MAX_EPOCHS)


def pack_into_pieces(documents_df: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with its position, token ``ids`` and checksum."""
    sequences_df = pack_documents(
        documents_df, Tokenizer(PACKING_TOKENIZER), end_id=DOCUMENT_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences_df).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    num_folds, remainder = fold
    return (crc32(col("doc_id").cast("string")) % num_folds == remainder).alias(
        "held_out"
    )


def _prediction_columns(fold: tuple[int, int]) -> list[Column | str]:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return ["doc_id", _is_held_out(fold), "score", predicted]
