"""Every job by name, for tools that run jobs by name (tests, timing, schedulers)."""

from __future__ import annotations

from tidewater.jobs import aggregates, joins, live, ordered, outputs, readings, text, windows

JOBS = {
    "running_sum": aggregates.running_sum,
    "running_max": aggregates.running_max,
    "running_max_by": aggregates.running_max_by,
    "running_avg": aggregates.running_avg,
    "value_histogram": aggregates.value_histogram,
    "sensor_totals": aggregates.sensor_totals,
    "sensor_daily_profile": aggregates.sensor_daily_profile,
    "jump_alerts": ordered.jump_alerts,
    "jump_alerts_ttl": ordered.jump_alerts_ttl,
    "arrival_timers": ordered.arrival_timers,
    "event_timers": ordered.event_timers,
    "count_window_sliding": ordered.count_window_sliding,
    "count_window_tumbling": ordered.count_window_tumbling,
    "count_window_all": ordered.count_window_all,
    "triggered_window": ordered.triggered_window,
    "running_top_k": ordered.running_top_k,
    "tumbling_window": windows.tumbling_window,
    "sliding_window": windows.sliding_window,
    "arrival_tumbling_window": windows.arrival_tumbling_window,
    "arrival_sliding_window": windows.arrival_sliding_window,
    "offset_window": windows.offset_window,
    "window_all": windows.window_all,
    "window_reduce": windows.window_reduce,
    "window_contents": windows.window_contents,
    "window_summary": windows.window_summary,
    "session_window": windows.session_window,
    "arrival_session_window": windows.arrival_session_window,
    "dynamic_session_window": windows.dynamic_session_window,
    "lateness_audit": windows.lateness_audit,
    "late_rows": windows.late_rows,
    "window_in_order": windows.window_in_order,
    "window_out_of_order": windows.window_out_of_order,
    "window_allowed_lateness": windows.window_allowed_lateness,
    "source_progress": windows.source_progress,
    "inner_join_history": joins.inner_join_history,
    "window_join": joins.window_join,
    "sliding_window_join": joins.sliding_window_join,
    "interval_join": joins.interval_join,
    "session_window_join": joins.session_window_join,
    "dept_name_as_of": joins.dept_name_as_of,
    "threshold_alerts": joins.threshold_alerts,
    "keyed_threshold_alerts": joins.keyed_threshold_alerts,
    "watchlist_readings": joins.watchlist_readings,
    "tokenize_lines": text.tokenize_lines,
    "batch_word_count": text.batch_word_count,
    "running_word_count": text.running_word_count,
    "word_window_top_n": text.word_window_top_n,
    "udtf_split": text.udtf_split,
    "udtf_split_outer": text.udtf_split_outer,
    "project_ids": readings.project_ids,
    "filter_sensor": readings.filter_sensor,
    "expand_conditional": readings.expand_conditional,
    "split_parity": readings.split_parity,
    "route_readings": readings.route_readings,
    "cluster_by_key": readings.cluster_by_key,
    "rebalance": readings.rebalance,
    "shard_by_hash": readings.shard_by_hash,
    "shard_counts": readings.shard_counts,
    "union_all": readings.union_all,
    "co_map": readings.co_map,
    "format_records": readings.format_records,
    "format_time": readings.format_time,
    "dedupe_readings": readings.dedupe_readings,
    "parse_readings": readings.parse_readings,
    "window_top_n": readings.window_top_n,
    "window_top_n_report": readings.window_top_n_report,
    "table_agg_top2": readings.table_agg_top2,
    "weighted_avg": readings.weighted_avg,
    "udf_hash": readings.udf_hash,
    "sql_create_table": readings.sql_create_table,
    "sql_view_query": readings.sql_view_query,
    "map_with_setup": readings.map_with_setup,
    "keyed_process": readings.keyed_process,
    "sensor_alert_job": readings.sensor_alert_job,
    "generate_sequence": outputs.generate_sequence,
    "generate_table": outputs.generate_table,
    "custom_source": outputs.custom_source,
    "sql_source_to_sink": outputs.sql_source_to_sink,
    "write_text_files": outputs.write_text_files,
    "kafka_sink": outputs.kafka_sink,
    "kafka_sink_routed": outputs.kafka_sink_routed,
    "write_jdbc": outputs.write_jdbc,
    "custom_sink": outputs.custom_sink,
    "write_labelled": outputs.write_labelled,
    "write_exactly_once": outputs.write_exactly_once,
    "resumable_word_count": outputs.resumable_word_count,
    "kafka_ingest_committed": outputs.kafka_ingest_committed,
    "ingest_readings_upsert": outputs.ingest_readings_upsert,
    "latest_level_upsert": outputs.latest_level_upsert,
    "top_levels_from_messages": outputs.top_levels_from_messages,
    "running_reduce": aggregates.running_reduce,
    "running_total": aggregates.running_total,
    "value_histogram_running": aggregates.value_histogram_running,
    "window_aggregate": windows.window_aggregate,
    "late_data_job": live.late_data_job,
    "gateway_outage_job": live.gateway_outage_job,
    "smooth_levels_job": live.smooth_levels_job,
    "staff_directory_job": live.staff_directory_job,
    "interval_join_stream": live.interval_join_stream,
    "alert_episodes_job": live.alert_episodes_job,
    "parse_records": live.parse_records,
    "clean_readings_job": live.clean_readings_job,
    "level_series_job": live.level_series_job,
    "confirmed_alerts_job": live.confirmed_alerts_job,
    "delivery_report_job": live.delivery_report_job,
    "staff_history_job": live.staff_history_job,
    "staff_shifts_job": live.staff_shifts_job,
    "sustained_level_job": live.sustained_level_job,
}
