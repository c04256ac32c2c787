"""Jobs that train and evaluate language detectors on the available labelled text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewatch.functions.text import fingerprint
from tonewatch.operators import language
from tonewatch.operators.skew import skew_join
from tonewatch.operators.translation import language_code
from tonewatch.plans.shared import JobData
from tonewatch.sources.scratch import staged
from tonewatch.sources.tables import TableStore


def language_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save a character-trigram profile for each language from the labelled titles."""
    labelled = JobData(spark, data_dir).article_meta.filter(
        (F.col("title") != "") & (F.col("lang") != "")
    )
    examples = labelled.select(
        F.col("title").alias("text"), F.upper("lang").alias("lang")
    )
    with staged(language.trigram_profiles(examples)) as profiles:
        return TableStore(spark, out_dir).save(
            "language_profiles", language.with_language_shares(profiles)
        )


def detect_name_language(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a language detector on recorded translator responses and return a held-out prediction for each name."""
    store = TableStore(spark, out_dir)
    latest_label = F.max_by(
        "detected_lang", F.when(F.col("detected_lang").isNotNull(), F.col("reply_id"))
    )
    responses = JobData(spark, data_dir).translator_replies
    names = responses.groupBy(F.col("source_text").alias("text")).agg(
        language_code(latest_label).alias("label")
    )
    predictions = _predict_held_out(
        names, language.NAME_DETECTOR, "auto", store, "name_language"
    )
    return predictions.select("text", "predicted", "label").toDF(
        "source_text", "predicted_lang", "known_lang"
    )


def fill_title_language(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the language of each title and save the metadata with missing languages imputed.

    Missing values use the most frequent language among records with the same title, falling back to the prediction.
    """
    meta = JobData(spark, data_dir).article_meta
    store = TableStore(spark, out_dir)
    known_lang = F.upper(F.nullif("lang", F.lit("")))
    label_counts = (
        meta.filter(F.col("title") != "")
        .groupBy(F.col("title").alias("text"), known_lang.alias("label"))
        .count()
    )
    most_frequent_label = F.min(
        F.when(F.col("label").isNotNull(), F.struct(-F.col("count"), "label"))
    )["label"]
    titles = label_counts.groupBy("text").agg(most_frequent_label.alias("label"))
    predictions = _predict_held_out(
        titles, language.TITLE_DETECTOR, "", store, "title_language"
    )
    predictions = predictions.toDF("title", "known_lang", "predicted_lang")

    imputed_lang = F.coalesce(
        F.nullif("lang", F.lit("")),
        "known_lang",
        F.nullif("predicted_lang", F.lit("")),
        "lang",
    )
    imputed_meta = skew_join(meta, predictions, "title", "left").withColumn(
        "lang", imputed_lang
    )
    store.save("article_meta_filled", imputed_meta.select(*meta.columns))
    return predictions


def evaluate_language_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the detector on documents with even IDs, evaluate it on those with odd IDs, and report its accuracy."""
    store = TableStore(spark, out_dir)
    documents = JobData(spark, data_dir).documents.dropna().toDF("id", "text", "label")
    is_training = F.col("id") % 2 == 0
    model = store.save(
        "prose_language_model",
        language.PROSE_DETECTOR.fit(documents.filter(is_training)),
    )
    held_out = documents.filter(~is_training)
    raw_predictions = held_out.drop("text").join(
        language.PROSE_DETECTOR.predict(model, held_out), "id", "left"
    )
    predictions = store.save(
        "prose_language", raw_predictions.fillna("auto", "predicted")
    )
    _report_accuracy(predictions, store, "prose_language")
    return predictions.toDF("doc_id", "lang", "predicted_lang")


def _predict_held_out(
    texts: DataFrame,
    detector: language.LanguageDetector,
    default_label: str,
    store: TableStore,
    table_name: str,
) -> DataFrame:
    """Fit and save a model on the distinct ``texts``, then save a prediction for each with its own label held out."""
    with staged(texts) as examples:
        model = store.save(f"{table_name}_model", detector.fit(examples))
        keyed = examples.withColumn("id", fingerprint("text"))
        raw_predictions = keyed.join(
            detector.predict(model, keyed, held_out=True), "id", "left"
        )
        predictions = store.save(
            table_name,
            raw_predictions.fillna(default_label, "predicted").select(
                "text", "label", "predicted"
            ),
        )
    _report_accuracy(predictions, store, table_name)
    return predictions


def _report_accuracy(
    predictions: DataFrame, store: TableStore, report_prefix: str
) -> None:
    matrix = language.confusion_matrix(predictions, "label", "predicted")
    store.report(f"{report_prefix}_confusion", matrix)
    store.report(f"{report_prefix}_accuracy", language.accuracy(matrix))
