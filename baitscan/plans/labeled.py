"""Jobs over the labeled corpus (``labeled_mail``): splits, both detectors and their metrics.

The keyword rules judge a text by lifting it into a message (subject '', no
links unless asked) and scoring its keyword intent; a text is positive when
score / 100 > 0.5.  The classifier is TF-IDF + logistic regression fitted on
the corpus's training rows; a text is positive when P(phishing) > 0.5.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baitscan import config as K
from baitscan.operators import classifier as C
from baitscan.operators import evaluation as E
from baitscan.operators.comparison import difference_intervals, tuned_weights
from baitscan.operators.sampling import seeded_sample, stratified_split as split_rows
from baitscan.operators.scan import scan_messages, with_factor_flags, with_heuristic_intent
from baitscan.session import job_folder, lasting_root, stored
from baitscan.sources.labeled import (
    labeled_path,
    read_labeled_csv as read_csv,
    read_labeled_table,
    text_to_messages as lift,
    write_labeled_csv,
)

RULES_THRESHOLD = 0.5


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labeled_table(spark, labeled_path(data_dir))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).filter(F.col("dataset") == "test")


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).filter(F.col("dataset") == "train")


def rules_judgement(df: DataFrame, with_links: bool = False) -> DataFrame:
    """Add total_score, probability = score / 100 and predicted (probability > 0.5)."""
    scored = scan_messages(lift(df, "text", with_links=with_links))
    prob = (F.col("total_score") / 100.0).alias("probability")
    return scored.select(
        *[c for c in df.columns if c != "text"],
        "total_score",
        prob,
        F.when(prob > RULES_THRESHOLD, 1).otherwise(0).alias("predicted"),
    )


def text_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labeled text as a message row."""
    df = corpus(spark, data_dir).select("sample_id", "text")
    return lift(df)


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-rules score, probability and predicted label of each test text."""
    df = _test_rows(spark, data_dir).select("sample_id", "text")
    return rules_judgement(df)


def evaluate_rules_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """As evaluate_rules, with links extracted from the text so link targets can score."""
    df = _test_rows(spark, data_dir).select("sample_id", "text")
    return rules_judgement(df, with_links=True)


def _judged_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_judgement(_test_rows(spark, data_dir).select("sample_id", "text", "label", "subtype"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules' precision, recall, F1 and confusion counts on the test rows."""
    return E.binary_metrics(_judged_tests(spark, data_dir))


def metrics_by_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules' metrics per subtype that has both classes among its test rows."""
    return E.metrics_by_group(_judged_tests(spark, data_dir), "subtype").select(
        "subtype", "precision", "recall", "f1", "support"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules' metrics as the score cut-off moves from 0 to 90."""
    return E.threshold_sweep(_judged_tests(spark, data_dir))


def score_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (true label, rules score)."""
    return _judged_tests(spark, data_dir).groupBy("label", "total_score").agg(F.count(F.lit(1)).alias("n_rows"))


# --- splits ----------------------------------------------------------------------------


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of the whole corpus, keeping each label's share."""
    return split_rows(corpus(spark, data_dir).select("sample_id", "label")).select("sample_id", "split")


def sample_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70% training sample of the whole corpus; the rest is kept apart."""
    return seeded_sample(corpus(spark, data_dir).select("sample_id")).select("sample_id", "role")


# --- CSV -------------------------------------------------------------------------------


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a labeled CSV file or folder."""
    return read_csv(spark, path)


def export_labeled_splits(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the training and test rows as two CSV outputs, then read both back."""
    out = output_dir or job_folder(spark, "labeled_splits")
    df = corpus(spark, data_dir)
    parts = []
    for name in ("train", "test"):
        path = f"{out}/{name}"
        write_labeled_csv(df.filter(F.col("dataset") == name), path)
        parts.append(read_csv(spark, path).select(F.lit(name).alias("dataset"), "text", "label", "subtype"))
    return parts[0].unionByName(parts[1])


# --- classifier ------------------------------------------------------------------------


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000-term vocabulary of the training rows with counts and idf."""
    return C.vocabulary(_train_rows(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF vector of every labeled text over the training vocabulary."""
    vocab = C.Vocabulary.collect(C.vocabulary(_train_rows(spark, data_dir)))
    model = PipelineModel(stages=C.featurizer(vocab))
    df = C.with_tokens(corpus(spark, data_dir).select("sample_id", "text"))
    return model.transform(df).select("sample_id", *C.sparse_entries("features"))


SAVED_MODELS_SCHEMA = "training string, path string"


def fitted(spark: SparkSession, data_dir: str, save_to: str | None = None):
    """The classifier for the training rows: loaded if already saved for the same rows, else fitted and saved.

    Models lie in ``save_to``, by default in the shared folder, where later
    sessions find them too.  A table there lists each model, once it is saved in
    full, with a fingerprint of its training rows and fit settings; rows that
    changed in any way lead to a new model.  Returns (model, vocabulary table,
    model path).
    """
    train = _train_rows(spark, data_dir).select("text", "label")
    training = f"{C.FIT_SETTINGS}-{C.training_fingerprint(train)}"
    base = save_to or f"{lasting_root(spark)}/baitscan-classifier"
    try:
        saved = spark.read.schema(SAVED_MODELS_SCHEMA).parquet(f"{base}/saved")
        path = saved.filter(F.col("training") == training).agg(F.min("path")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        path = None
    if path is None:
        path = f"{base}/{uuid.uuid4().hex}"
        model, vocab = C.fit_classifier(spark, train)
        model.save(f"{path}/model")
        vocab.write.parquet(f"{path}/vocabulary")
        spark.createDataFrame([(training, path)], SAVED_MODELS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/saved")
    return PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/vocabulary"), f"{path}/model"


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient per vocabulary term, and the intercept under a null term."""
    model, vocab, _ = fitted(spark, data_dir)
    return C.coefficients(spark, model, vocab)


def predict_phishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier probability and predicted label of each test text."""
    model, _, _ = fitted(spark, data_dir)
    return C.predict(model, _test_rows(spark, data_dir).select("sample_id", "text")).select(
        "sample_id", "probability", "predicted"
    )


def top_phishing_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k terms pushing most toward phishing and the k pushing most away."""
    coefs = train_classifier(spark, data_dir).filter(F.col("term").isNotNull())
    top = coefs.orderBy(F.desc("coefficient"), F.asc("term")).limit(k)
    bottom = coefs.orderBy(F.asc("coefficient"), F.asc("term")).limit(k)

    def ranked(df: DataFrame, direction: str) -> DataFrame:
        w = Window.orderBy(F.desc(F.abs("coefficient")), F.asc("term"))
        return df.select(
            F.lit(direction).alias("direction"), F.row_number().over(w).cast("int").alias("rank"), "term", "coefficient"
        )

    return ranked(top, "phishing").unionByName(ranked(bottom, "not_phishing"))


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on training rows and judge held-out rows; a seeded 70% sample stands in when there are none."""
    df = corpus(spark, data_dir)
    has_train = df.filter(F.col("dataset") == "train").limit(1).count() > 0
    if has_train:
        model = fitted(spark, data_dir)[0]
        judged = df.filter(F.col("dataset") == "test")
    else:
        sampled = seeded_sample(df)
        judged = sampled.filter(F.col("role") == "rest")
        model, _ = C.fit_classifier(spark, sampled.filter(F.col("role") == "train").select("text", "label"))
    preds = C.predict(model, judged.select("text", "label"))
    metrics = E.binary_metrics(preds)
    return metrics.select(
        F.lit(not has_train).alias("fallback"), "support", "precision", "recall", "f1"
    )


def both_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, subtype and the verdicts ``classifier`` and ``rules`` of each test row, found in one pass and stored."""
    model, _, _ = fitted(spark, data_dir)
    by_classifier = C.predict(model, _test_rows(spark, data_dir).select("text", "label", "subtype"))
    judged = rules_judgement(by_classifier.select("text", "label", "subtype", F.col("predicted").alias("classifier")))
    return stored(judged.select("label", "subtype", "classifier", F.col("predicted").alias("rules")), "judged_tests")


def evaluate_detectors(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Classifier and rules on the test rows, overall, plus the rules per subtype; written as a table."""
    judged = both_judgements(spark, data_dir)
    cols = list(E.METRIC_COLUMNS)
    overall = [E.binary_metrics(judged, predicted=name).select(F.lit(name).alias("detector"), F.lit(None).cast("string").alias("subtype"), *cols) for name in ("classifier", "rules")]
    by_subtype = E.metrics_by_group(judged, "subtype", predicted="rules").select(F.lit("rules").alias("detector"), "subtype", *cols)
    out = output_path or job_folder(spark, "detector_comparison")
    overall[0].unionByName(overall[1]).unionByName(by_subtype).write.parquet(out)
    return spark.read.parquet(out)


def detector_difference_intervals(spark: SparkSession, data_dir: str, seed: int = K.DEFAULT_SEED) -> DataFrame:
    """95% intervals of both detectors' metrics on the test rows, and of the differences between them."""
    return difference_intervals(both_judgements(spark, data_dir), "classifier", "rules", seed=seed)


def tune_factor_weights(spark: SparkSession, data_dir: str, profiles_path: str | None = None) -> DataFrame:
    """The factor weights that separate the training rows best, beside the defaults, with their F1.

    Both are written to ``profiles_path`` as weight profiles (profile, factor,
    weight), which mail can be scored with.
    """
    out = profiles_path or f"{job_folder(spark, 'tuned_weights')}/profiles"
    lifted = with_heuristic_intent(lift(corpus(spark, data_dir).select("dataset", "label", "text"), "text", with_links=True))
    rows = [
        (name, factor, weight, train, test)
        for name, weights, train, test in tuned_weights(with_factor_flags(lifted))
        for factor, weight in weights.items()
    ]
    tuned = spark.createDataFrame(rows, "profile string, factor string, weight int, f1_train double, f1_test double")
    tuned.select("profile", "factor", "weight").write.parquet(out)
    return tuned


def train_baseline_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split 70/30 by label, write both sets as CSV, fit on the training set, report test metrics."""
    out = output_dir or job_folder(spark, "baseline_classifier")
    split = split_rows(corpus(spark, data_dir).select("sample_id", "text", "label", "subtype"))
    write_labeled_csv(split.filter(F.col("split") == "train"), f"{out}/train")
    write_labeled_csv(split.filter(F.col("split") == "test"), f"{out}/test")
    train = read_csv(spark, f"{out}/train")
    test = read_csv(spark, f"{out}/test")
    model, _ = C.fit_classifier(spark, train)
    model.save(f"{out}/model")
    metrics = E.binary_metrics(C.predict(model, test))
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return metrics.select(
        n_train.cast("bigint").alias("n_train"), F.col("support").alias("n_test"), "precision", "recall", "f1"
    )


# --- the same rules stated in DuckDB SQL, for checking the jobs above ----------------------
#
# Views are named after the tables.  These statements spell the keyword rules
# out with the same lexicons, one CASE or list_filter per lexicon.

_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LINK = r"https?://[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}<>" + '"' + r"{}|\\^`\[\]]+"


def _sql_list(terms) -> str:
    return "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in terms) + "]"


def _sql_any(expr: str, terms) -> str:
    return "(" + " OR ".join(f"contains({expr}, '{t}')" for t in dict.fromkeys(terms)) + ")"


def _rules_scores_sql(with_links: bool) -> str:
    identity = " ".join(f"WHEN contains(t, '{p}') THEN '{p.title()}'" for p in K.IDENTITY_PHRASES)
    position = ", ".join(f"nullif(instr(t, '{k}'), 0)" for k in K.ACTION_TERMS)
    links = f"regexp_extract_all(text, '{_LINK}', 0)" if with_links else "[]::VARCHAR[]"
    w = K.DEFAULT_WEIGHTS
    return f"""
WITH lifted AS (
  SELECT sample_id, label, subtype, ' ' || lower(text) AS t, {links} AS links
  FROM labeled_mail WHERE dataset = 'test'
), intent AS (
  SELECT *,
    CASE {identity} END AS claimed_identity,
    coalesce({position}) AS p,
    list_filter({_sql_list(K.URGENCY_TERMS)}, lambda k: contains(t, k)) AS urgency_signals,
    list_filter({_sql_list(K.AUTHORITY_TERMS)}, lambda k: contains(t, k)) AS authority_signals
  FROM lifted
), action AS (
  SELECT *, CASE WHEN p IS NOT NULL THEN regexp_replace(
      substring(t, greatest(1, p - 20), p + 50 - greatest(1, p - 20)), '^{_WS}+|{_WS}+$', '', 'g') END AS requested_action
  FROM intent
), fired AS (
  SELECT sample_id, label, subtype,
    coalesce({_sql_any('lower(claimed_identity)', K.IDENTITY_MISMATCH_TERMS)}, false) AS f1,
    len(list_filter(urgency_signals, lambda s: {_sql_any('lower(s)', K.URGENCY_HIGH_TERMS)})) > 0 AS f2,
    len(list_filter(authority_signals, lambda s: {_sql_any('lower(s)', K.AUTHORITY_SPOOF_TERMS)})) > 0 AS f3,
    len(list_filter(links, lambda s: {_sql_any('lower(s)', K.PAYLOAD_LINK_TERMS)})) > 0 AS f4,
    coalesce({_sql_any('lower(requested_action)', K.ACTION_REQUEST_TERMS)}, false) AS f5
  FROM action
), scored AS (
  SELECT sample_id, label, subtype,
    least(100, {w['claimed_identity_mismatch']} * f1::INTEGER + {w['urgency_high']} * f2::INTEGER
      + {w['authority_spoof']} * f3::INTEGER + {w['payload_links']} * f4::INTEGER
      + {w['action_request']} * f5::INTEGER)::INTEGER AS total_score
  FROM fired
), judged AS (
  SELECT *, total_score / 100.0 AS probability, CASE WHEN total_score / 100.0 > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM scored
)"""


def _metrics_sql(source: str, group: str = "") -> str:
    key = f"{group}, " if group else ""
    return f"""
SELECT {key}
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
  support, tp, fp, fn, tn
FROM (
  SELECT {key}count(*)::BIGINT AS support,
    count_if(label = 1 AND predicted = 1)::BIGINT AS tp, count_if(label <> 1 AND predicted = 1)::BIGINT AS fp,
    count_if(label = 1 AND predicted <> 1)::BIGINT AS fn, count_if(label <> 1 AND predicted <> 1)::BIGINT AS tn,
    min(label) AS lo, max(label) AS hi
  FROM {source} {"WHERE " + group + " IS NOT NULL GROUP BY " + group if group else ""}
) c {"WHERE lo <> hi" if group else ""}"""


KEYWORD_INTENTS_SQL = (
    _rules_scores_sql(False)
    + "\nSELECT sample_id, claimed_identity, requested_action, urgency_signals, authority_signals FROM action"
)
RULES_TEST_SCORES_SQL = _rules_scores_sql(False) + "\nSELECT sample_id, total_score, probability, predicted FROM judged"
RULES_TEST_SCORES_WITH_LINKS_SQL = (
    _rules_scores_sql(True) + "\nSELECT sample_id, total_score, probability, predicted FROM judged"
)
RULES_TEST_METRICS_SQL = _rules_scores_sql(False) + _metrics_sql("judged")
RULES_SUBTYPE_METRICS_SQL = (
    _rules_scores_sql(False)
    + "\nSELECT subtype, precision, recall, f1, support FROM ("
    + _metrics_sql("judged", "subtype")
    + ")"
)
RULES_THRESHOLD_SWEEP_SQL = _rules_scores_sql(False) + """
, cuts AS (SELECT unnest(range(0, 100, 10))::INTEGER AS threshold)
SELECT threshold, n_positive,
  coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM (
  SELECT threshold,
    count(j.sample_id) FILTER (WHERE j.total_score > threshold)::BIGINT AS n_positive,
    count(j.sample_id) FILTER (WHERE j.total_score > threshold AND j.label = 1) AS tp,
    count(j.sample_id) FILTER (WHERE j.total_score > threshold AND j.label <> 1) AS fp,
    count(j.sample_id) FILTER (WHERE j.total_score <= threshold AND j.label = 1) AS fn
  FROM cuts LEFT JOIN judged j ON true
  GROUP BY threshold
)"""
RULES_SCORE_HISTOGRAM_SQL = (
    _rules_scores_sql(False) + "\nSELECT label, total_score, count(*)::BIGINT AS n_rows FROM judged GROUP BY ALL"
)

LIFTED_TEXTS_SQL = """
SELECT sample_id, 'unknown@example.com' AS sender, NULL::VARCHAR AS reply_to, NULL::VARCHAR AS return_path,
  '' AS subject, NULL::VARCHAR AS date, text AS body_text, []::VARCHAR[] AS links,
  []::STRUCT(filename VARCHAR, mime_type VARCHAR)[] AS attachments
FROM labeled_mail"""

TRAINING_VOCABULARY_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}', 0) AS toks
  FROM labeled_mail WHERE dataset = 'train'
), tok AS (
  SELECT d, unnest(toks) AS term FROM docs
), stats AS (
  SELECT term, count(*)::BIGINT AS total_count, count(DISTINCT d)::BIGINT AS doc_freq FROM tok GROUP BY term
), top AS (
  SELECT * FROM stats ORDER BY total_count DESC, term LIMIT 1000
)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, total_count, doc_freq,
  ln((1.0 + (SELECT count(*) FROM docs)) / (1.0 + doc_freq)) + 1 AS idf
FROM top"""
