"""A DuckDB statement of the audit of two archive copies, written independently of the Spark job."""

AUDIT_COPIES_SQL = """
WITH a AS (SELECT *, sha256(coalesce(html, '')) = sha256 AS intact FROM page_archive),
b AS (SELECT *, sha256(coalesce(html, '')) = sha256 AS intact FROM page_replica),
both_copies AS (
  SELECT coalesce(a.record_id, b.record_id) AS record_id,
    CASE WHEN a.record_id IS NULL THEN 'missing' WHEN a.intact THEN 'intact' ELSE 'damaged' END AS archive_state,
    CASE WHEN b.record_id IS NULL THEN 'missing' WHEN b.intact THEN 'intact' ELSE 'damaged' END AS replica_state,
    CASE WHEN a.record_id IS NOT NULL AND b.record_id IS NOT NULL THEN concat_ws(',',
      CASE WHEN a.url IS DISTINCT FROM b.url THEN 'url' END, CASE WHEN a.captured_at IS DISTINCT FROM b.captured_at THEN 'captured_at' END,
      CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END, CASE WHEN a.html IS DISTINCT FROM b.html THEN 'html' END,
      CASE WHEN a.sha256 IS DISTINCT FROM b.sha256 THEN 'sha256' END) END AS differences
  FROM a FULL JOIN b ON a.record_id = b.record_id
)
SELECT * FROM both_copies WHERE archive_state <> 'intact' OR replica_state <> 'intact' OR differences <> ''
"""
