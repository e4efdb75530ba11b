"""Structured Streaming jobs over extract files arriving in a folder.

Every job reads headed CSV extract files as a stream and checkpoints its
progress, so that the final result does not depend on how the files were split
into micro-batches or on restarts:

* ``ingest_offer_files`` appends raw offers through the Parquet file sink,
  whose commit log makes the output exactly-once across restarts;
* the other jobs are streaming aggregations, kept by Spark in its state store:
  the latest version of every offer or application, sums per bank and
  application, first dates per application. After each batch the job's result is
  derived from them and replaces the stored table. A batch that is repeated after
  a failure starts from the state before it and replaces the table once more.

No watermark is set: late rows are never dropped, so state grows with the number
of ids. Choose Spark's RocksDB state store where it exceeds executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pretlake import schemas
from pretlake.functions import parsing, rules
from pretlake.operators import bronze, silver, validate
from pretlake.sources.tables import TableStore

LOAD_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def text_schema(headers: list[str]) -> T.StructType:
    return T.StructType([T.StructField(h, T.StringType()) for h in headers])


def read_extract_stream(
    spark: SparkSession, folder: str, headers: list[str], files_per_batch: int | None = None, clean: bool = False
) -> DataFrame:
    """Extract files of ``folder`` as a stream of text rows (with ``clean``,
    null tokens turned into nulls).

    A batch takes all waiting files unless ``files_per_batch`` limits it. Files
    must carry the headers in the given order (the stream's schema is fixed
    before any file is seen); a file with other headers stops the stream.
    """
    reader = (
        spark.readStream.schema(text_schema(headers))
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(folder)
    return validate.clean_tokens(stream) if clean else stream


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Raw offers ---------------------------------------------------------------


def ingest_offer_files(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append every offer row to the raw offers table with lineage; each row
    carries the load time of the micro-batch that stored it."""
    rows = read_extract_stream(spark, source, schemas.OFFER_HEADERS, files_per_batch, clean=True).select(
        *schemas.OFFER_HEADERS,
        F.date_format(F.current_timestamp(), LOAD_TIME_PATTERN).alias(schemas.LOADED_AT),
        F.lit(schemas.RAW_OFFERS).alias(schemas.SOURCE_FILE),
    )
    _run(rows.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint)
    return spark.read.parquet(table)


# Tables derived from streaming state -----------------------------------------

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Size of the extract files whose rows one task keeps state for at most, on average.
FILE_BYTES_PER_TASK = 128 * 1024 * 1024


def state_tasks(spark: SparkSession, folders: list[str]) -> int:
    """How many tasks share the state of a stream over the files in ``folders``:
    the session's shuffle partitions, or more if each would get too many rows."""
    files = spark.read.format("binaryFile").load(folders)  # only their lengths are read
    size = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), -(-size // FILE_BYTES_PER_TASK))


def _keep_table(
    state: DataFrame,
    result: Callable[[DataFrame], DataFrame],
    store: TableStore,
    name: str,
    checkpoint: str,
    folders: list[str],
) -> DataFrame:
    """Stores ``result`` of all rows of a streaming aggregation as table ``name`` after each batch.

    The files that lie in ``folders`` at the first start decide how many tasks
    share the state. Spark keeps that number with the checkpoint.
    """

    def replace(rows: DataFrame, batch_id: int) -> None:
        store.replace(result(rows), name, f"{batch_id:012d}")

    conf = store.spark.conf
    partitions = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, state_tasks(store.spark, folders))
    try:
        _run(state.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)
    finally:
        conf.set(SHUFFLE_PARTITIONS, partitions)
    # Without any file there has been no batch.
    return store.read(name) if store.exists(name) else result(store.spark.createDataFrame([], state.schema))


def _written() -> Column:
    """What orders the versions of a record."""
    return F.struct(parsing.to_wallclock("LastModifiedDate").alias("modified"), F.col("LastModifiedDate").alias("text"))


CURRENT_OFFERS = "offres_courantes"


def current_offers(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Current version of every offer id, whatever the arrival order, stored as ``offres_courantes``."""
    offers = read_extract_stream(spark, source, schemas.OFFER_HEADERS, files_per_batch)
    latest = offers.groupBy("Id").agg(F.max_by(F.struct(*schemas.OFFER_HEADERS), _written()).alias("latest"))
    return _keep_table(latest, lambda rows: rows.select("latest.*"), store, CURRENT_OFFERS, checkpoint, [source])


FUNNEL_TABLE = "entonnoir_canaux"


def channel_funnel(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Applications and wins per channel and creation month, over the latest valid version of every application id."""
    rows = validate.accepted_applications(read_extract_stream(spark, source, schemas.APPLICATION_HEADERS, files_per_batch))
    outcome = F.struct(
        F.col("Origine__c").alias("origine"),
        rules.month_start(parsing.to_wallclock("CreatedDate")).alias("mois_creation"),
        rules.converted_flag(F.col("StageName")).cast("int").alias("converted"),
    )
    latest = rows.groupBy("Id").agg(F.max_by(outcome, _written()).alias("latest"))

    def funnel(rows: DataFrame) -> DataFrame:
        return rows.groupBy("latest.origine", "latest.mois_creation").agg(
            F.count(F.lit(1)).alias("nombre_opportunites"), F.sum("latest.converted").alias("nombre_converties")
        )

    return _keep_table(latest, funnel, store, FUNNEL_TABLE, checkpoint, [source])


UNANSWERED = "opportunites_sans_reponse"


def unanswered_applications(
    spark: SparkSession,
    applications: str,
    offers: str,
    store: TableStore,
    checkpoint: str,
    as_of: str,
    days: int = 14,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Applications that no bank answered within ``days``, as of a given time.

    Both folders are read as one stream of dated events per application, so it
    does not matter which is ahead. An offer that arrives late but is dated in
    time takes its application off the list.
    """
    apps = validate.accepted_applications(read_extract_stream(spark, applications, schemas.APPLICATION_HEADERS, files_per_batch))
    quoted = validate.accepted_offers(read_extract_stream(spark, offers, schemas.OFFER_HEADERS, files_per_batch))
    created = parsing.to_wallclock("CreatedDate")
    events = apps.select(F.col("Id").alias("opportunity_id"), created.alias("created")).unionByName(
        quoted.where("Opportunity__c IS NOT NULL").select(F.col("Opportunity__c").alias("opportunity_id"), created.alias("offered")), allowMissingColumns=True
    )
    first = events.groupBy("opportunity_id").agg(F.min("created").alias("date_creation"), F.min("offered").alias("premiere_proposition"))

    def unanswered(rows: DataFrame) -> DataFrame:
        due = rows.select("opportunity_id", "date_creation", (F.col("date_creation") + F.make_dt_interval(F.lit(days))).alias("echeance"), "premiere_proposition")
        in_time = F.coalesce(F.col("premiere_proposition") <= F.col("echeance"), F.lit(False))
        return due.where((F.col("echeance") <= F.lit(as_of).cast("timestamp_ntz")) & ~in_time)

    return _keep_table(first, unanswered, store, UNANSWERED, checkpoint, [applications, offers])


# Bank scorecard -------------------------------------------------------------

def _partials(offers: DataFrame, *keys: str) -> DataFrame:
    rate = F.col("taux_hors_assurance")
    occupation = F.col("categorie_professionnelle")
    term = F.col("duree_pret_mois")
    amount = F.col("montant_pret_principal")

    def cond_rate(cond):
        return F.when(cond, rate)

    segments = {
        "rp": F.col("usage_bien") == "Résidence principale",
        "il": F.col("usage_bien") == "Investissement locatif",
        "sp": occupation == "Salarié du privé",
        "fo": occupation.contains("onctionnaire"),
    }
    aggs = {
        "n": F.count(F.lit(1)),
        "rate_sum": F.sum("taux_hors_assurance"),
        "rate_n": F.count("taux_hors_assurance"),
        "ins_sum": F.sum("taux_assurance"),
        "ins_n": F.count("taux_assurance"),
        "teg_sum": F.sum("taux_effectif_global"),
        "teg_n": F.count("taux_effectif_global"),
    }
    for key, cond in segments.items():
        aggs[f"{key}_sum"] = F.sum(cond_rate(cond))
        aggs[f"{key}_n"] = F.count(cond_rate(cond))
    aggs.update(
        {
            "t1": F.count_if(term <= 180),
            "t2": F.count_if(term.between(181, 240)),
            "t3": F.count_if(term.between(241, 300)),
            "t4": F.count_if(term > 300),
            "amt_min": F.min(amount),
            "amt_max": F.max(amount),
            "amt_sum": F.sum(amount),
            "amt_n": F.count(amount),
            "elig": F.count_if(F.col("eligibilite") == "Éligible"),
            "first": F.min("date_creation"),
            "last": F.max("date_creation"),
            "loaded": F.max(rules.load_time_key(F.col(schemas.LOADED_AT))),
        }
    )
    return offers.groupBy(*keys).agg(*[e.alias(k) for k, e in aggs.items()])


def _merge_partials(parts: DataFrame) -> DataFrame:
    mins = {"amt_min", "first"}
    maxs = {"amt_max", "last", "loaded"}
    exprs = []
    for c in parts.columns:
        if c == "partenaire_id":
            continue
        if c in mins:
            exprs.append(F.min(c).alias(c))
        elif c in maxs:
            exprs.append(F.max(c).alias(c))
        else:
            exprs.append(F.sum(c).alias(c))
    return parts.groupBy("partenaire_id").agg(*exprs)


def _scorecard(partials: DataFrame) -> DataFrame:
    def mean(prefix: str):
        return F.try_divide(F.col(f"{prefix}_sum"), F.col(f"{prefix}_n").cast("double"))

    return partials.select(
        "partenaire_id",
        F.col("n").cast("long").alias("nombre_propositions"),
        F.col("applications").cast("long").alias("nombre_opportunites"),
        mean("rate").alias("taux_moyen_hors_assurance"),
        mean("ins").alias("taux_moyen_assurance"),
        mean("teg").alias("taux_moyen_effectif_global"),
        mean("rp").alias("taux_moyen_residence_principale"),
        mean("il").alias("taux_moyen_investissement_locatif"),
        mean("sp").alias("taux_moyen_salarie_prive"),
        mean("fo").alias("taux_moyen_fonctionnaire"),
        F.col("t1").cast("long").alias("count_duree_15ans_ou_moins"),
        F.col("t2").cast("long").alias("count_duree_15_20ans"),
        F.col("t3").cast("long").alias("count_duree_20_25ans"),
        F.col("t4").cast("long").alias("count_duree_plus_25ans"),
        F.col("amt_min").alias("montant_min"),
        F.col("amt_max").alias("montant_max"),
        mean("amt").alias("montant_moyen"),
        rules.percent(F.col("elig"), F.col("n")).alias("pourcentage_eligibilite"),
        F.col("first").alias("premiere_proposition"),
        F.col("last").alias("derniere_proposition"),
        rules.load_time_text(F.col("loaded")).alias("derniere_mise_a_jour"),
    )


SCORECARD = "metriques_banques"
TYPED_APPLICATIONS = "opportunites_typees"


def bank_scorecard(
    spark: SparkSession,
    source: str,
    applications: DataFrame,
    store: TableStore,
    checkpoint: str,
    load_time: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bank scorecard kept current as offer files arrive.

    ``applications`` is the static raw applications table. It is typed and
    stored once per call; offers are validated, typed and enriched against it as
    in the batch pipeline, and summed per bank and application.
    """
    typed = bronze.bronze_opportunities(validate.accepted_applications(applications), load_time)
    used = ["opportunity_id", *(name for name, _ in schemas.OFFER_APPLICATION_ATTRIBUTES)]
    store.replace(typed.select(*used), TYPED_APPLICATIONS, load_time)
    rows = validate.accepted_offers(read_extract_stream(spark, source, schemas.OFFER_HEADERS, files_per_batch))
    offers = silver.silver_offers(bronze.bronze_offers(rows, load_time), store.read(TYPED_APPLICATIONS))

    def scorecard(sums: DataFrame) -> DataFrame:
        applications_met = F.col("opportunity_id").isNotNull().cast("int")
        return _scorecard(_merge_partials(sums.withColumn("applications", applications_met).drop("opportunity_id")))

    return _keep_table(_partials(offers, "partenaire_id", "opportunity_id"), scorecard, store, SCORECARD, checkpoint, [source])
