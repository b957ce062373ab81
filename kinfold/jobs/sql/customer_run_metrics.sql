-- The rows of run_metrics_report without the run id.
SELECT metrics.*
FROM customer_run_counts, LATERAL (VALUES
    ('validate', 'total_records', 'count', delivered::DOUBLE),
    ('validate', 'valid_records', 'count', valid),
    ('validate', 'invalid_records', 'count', delivered - valid),
    ('validate', 'schema_pass_rate_pct', 'metric', @percent(valid, delivered)),
    ('quality', 'quality_passed_records', 'count', promoted),
    ('quality', 'quality_failed_records', 'count', valid - promoted),
    ('quality', 'quality_pass_rate_pct', 'metric', @percent(promoted, valid)),
    ('quality', 'mean_quality_score', 'metric', mean_score),
    ('dedup', 'records_before', 'count', records),
    ('dedup', 'records_after', 'count', survivors),
    ('dedup', 'dedup_rate_pct', 'metric', @percent(records - survivors, records)),
    ('match', 'fuzzy_candidate_pairs', 'count', matches),
    ('match', 'fuzzy_avg_confidence', 'metric', mean_confidence),
    ('golden', 'source_entities', 'count', survivors),
    ('golden', 'golden_records', 'count', golden),
    ('golden', 'compression_ratio_pct', 'metric', @percent(survivors - golden, survivors))
) AS metrics(phase, metric_name, metric_type, metric_value)
