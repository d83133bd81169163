"""Each corpus operator as a function of ``(spark, data_dir)`` over the standard corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acquaint.llm.alignment import align_tokens, count_links, score_alignments
from acquaint.llm.bit_slices import build_index, quantize, search_index
from acquaint.llm.collocations import mine_phrases
from acquaint.llm.corpus import (
    EOS_TOKEN_ID,
    default_sentencepiece_model_file,
    default_tokenizer_file,
    read_corpus_table,
)
from acquaint.llm.decontamination import find_contamination
from acquaint.llm.language import identify_languages, train_language_model
from acquaint.llm.licenses import scan_licenses
from acquaint.llm.near_duplicates import group_near_duplicates
from acquaint.llm.packing import tokenize_into_pieces, pack_pieces
from acquaint.llm.secret_patterns import PATTERNS, bootstrap_examples
from acquaint.llm.secret_scan import TAGGER_SPAN_KIND, find_secrets, train_secret_tagger
from acquaint.llm.site_style import build_style_tree, extract_main_text
from acquaint.llm.token_spans import TokenizerPair
from acquaint.llm.toxicity import score_toxicity, train_from_labels
from acquaint.llm.url_examples import generate_example_urls
from acquaint.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model
from acquaint.llm.warc import read_archives, write_archives
from acquaint.plans.lineage import spool, new_work_dir

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# License notices whose exact matches are counted and located in the license report.
BASE_WORDINGS = ("under the mit license", "apache license version 2", "cc by nc")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, top similarity and matching benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select("doc_id", "contaminated", "similarity", "matches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 25% from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions_df = identify_languages(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "spans")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on the example URLs."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts_df = filter_urls(
        pages, URL_RULES, train_url_model(generate_example_urls(spark))
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
                                  FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
  FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2),
links AS MATERIALIZED (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed position of each document piece, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, default_tokenizer_file(), EOS_TOKEN_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    labels = read_corpus_table(spark, data_dir, "labels").where(_assign_fold(5) != 0)
    model = train_from_labels(docs.where("NOT held_out"), labels)
    scored_df = score_toxicity(docs, model)
    return scored_df.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_work_dir(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
  SELECT *, CASE WHEN strlen(payload) >= 1000
    THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
  FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the matches and all spans."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans_expr = f"filter(spans, s -> s.kind != '{TAGGER_SPAN_KIND}')"
    kinds = [pattern.kind for pattern in PATTERNS]
    tagger = train_secret_tagger(bootstrap_examples(docs))
    return find_secrets(docs, tagger, whole_matches=True).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql(pattern_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_WORDINGS`` match positions and all of its license labels."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda n: n["is_verbatim"] & n["wording"].isin(*BASE_WORDINGS)
    )
    return scanned_df.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start_word) AS first_word",
        "array_max(base.start_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_index(build_index(vectors), vectors.where("vec_id % 100 = 0"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS codes FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.codes, c.codes)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id,
  (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
  vec_id, score
FROM scores QUALIFY rank <= 10
"""


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers per document; return token, group and link counts and frequencies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.from_files(
        default_tokenizer_file(), default_sentencepiece_model_file()
    )
    aligned_df = spool(
        align_tokens(docs, tokenizers).select("doc_id", "alignment"), compression="zstd"
    )
    return score_alignments(aligned_df, count_links(aligned_df)).selectExpr(
        "bigint(doc_id) AS doc_id",
        *("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language by association score."""
    return mine_phrases(read_corpus_table(spark, data_dir, "documents"))


STRONGEST_PHRASES_SQL = r"""
WITH
pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
  FROM (SELECT lang, unnest(regexp_split_to_array(
          translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
counts AS MATERIALIZED (
  SELECT lang, words, count(*) AS f
  FROM (SELECT lang, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
        FROM pieces, range(1, 4) sizes(size))
  GROUP BY ALL),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
cuts AS (
  SELECT c.lang, c.words, a, x.f AS l, y.f AS r,
    (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
  JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
  JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
held AS (
  SELECT lang, words, max(a) AS longer
  FROM (SELECT lang, unnest([words[:2], words[2:]]) AS words, a
        FROM candidates WHERE len(candidates.words) = 3)
  GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY ALL),
survivors AS (
  SELECT *, array_to_string(words, ' ') AS phrase
  FROM cuts LEFT JOIN held USING (lang, words) WHERE 100 * coalesce(longer, 0) < 50 * a)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM survivors JOIN totals USING (lang) QUALIFY rank <= 2000
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, build_style_tree(pages))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
