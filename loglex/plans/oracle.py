"""DuckDB SQL that states what the deterministic jobs return, for checking them.

The SQL reads the input tables as views named after them. Each constant
lives beside the jobs it describes (the ``*_sql`` modules of this package)
and is named for the job whose result it states.
"""

from __future__ import annotations

from loglex.plans import access_sql, clustering_sql, ingest_sql, traffic_sql, words_sql

# Jobs whose output SQL can state exactly; estimates, samples, fitted
# models and jobs with an open partition choice are left out.
ORACLE_JOBS = {
    access_sql: (
        "clean_access_log parse_access_lenient parse_access_strict parse_access_narrow request_time "
        "request_time_utc null_line_count incomplete_parsed_rows rejected_lines null_profile table_shape "
        "blank_field_profile keyed_request_sample weekday_endpoint_counts busiest_endpoint_by_weekday "
        "busiest_endpoint_by_weekday_join busiest_endpoint_count_semijoin describe_content_size "
        "content_size_stats status_counts distinct_status_count statuses_by_frequency status_log_frequency "
        "top_hosts top_endpoints non_ok_requests top_non_ok_endpoints unique_host_count host_days "
        "distinct_host_days daily_unique_hosts daily_requests daily_requests_per_host daily_requests_by_date "
        "not_found_requests not_found_total not_found_by_day not_found_by_hour not_found_by_year "
        "top_not_found_endpoints top_not_found_hosts top_not_found_days fewest_not_found_years "
        "request_calendar_parts log_preview top_bytes_endpoints daily_status_classes top_referrers late_line_profile"
    ),
    words_sql: (
        "tokenize_clean tokenize_raw strip_punctuation remove_stop_words long_tokens stop_word_list "
        "parse_stored_counts merge_word_counts store_word_counts word_counts_clean word_counts_raw top_words "
        "top_long_words top_words_overall top_words_from_stored_counts top_long_words_alphabetical "
        "top_words_per_file word_job_counts distinctive_words word_index"
    ),
    ingest_sql: (
        "response_code_distribution method_distribution top_ingested_hosts decode_messages partition_completion "
        "ingest_log_stream ingest_log_stream_narrow streaming_response_codes ingest_report streaming_hourly_errors "
        "rebuild_ingested_log ingest_without_resends"
    ),
    traffic_sql: (
        "load_partitioned_log broken_link_sources not_found_bursts pages_visited_together"
    ),
    clustering_sql: "request_features ip_feature assembled_features scaled_features",
}


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job whose result SQL can state."""
    return {
        name: getattr(module, name.upper()).strip()
        for module, names in ORACLE_JOBS.items()
        for name in names.split()
    }
