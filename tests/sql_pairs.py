"""Map each query that can be expressed in SQL to its reference SQL statement."""

from tallyhouse.queries import (
    browse,
    browse_sql,
    derive,
    derive_sql,
    dimensions,
    dimensions_sql,
    jobs,
    jobs_sql,
    loads,
    loads_sql,
    records,
    records_sql,
    scheduled,
    scheduled_sql,
    scores,
    scores_sql,
    sheets,
    sheets_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

SQL_BY_QUERY = {
    loads.load_partitioned_dau: loads_sql.LOADED_DAU,
    loads.load_partitioned_inventory: loads_sql.LOADED_INVENTORY,
    loads.load_partitioned_orders: loads_sql.LOADED_ORDERS,
    loads.load_unpartitioned_events: loads_sql.LOADED_EVENTS,
    loads.load_merged_products: loads_sql.MERGED_PRODUCTS,
    loads.load_merged_shows: loads_sql.MERGED_SHOWS,
    loads.load_merged_keep_duplicates: loads_sql.MERGED_SHOWS_WITH_DUPLICATES,
    loads.load_merged_stock: loads_sql.MERGED_STOCK,
    loads.nightly_warehouse_load: loads_sql.DELIVERY_AUDIT,
    loads.partition_load_preview: loads_sql.ORDER_LOAD_PREVIEW,
    staging.check_staged_headers: staging_sql.HEADERS_PER_DELIVERY,
    staging.scan_staged_quoted: staging_sql.QUOTED_SHOWS,
    staging.staged_record_audit: staging_sql.MALFORMED_RECORDS,
    staging.staged_file_inventory: staging_sql.FILES_AND_FOLDERS,
    staging.late_staged_files: staging_sql.LATE_FILES,
    staging.typed_inventory: staging_sql.TYPED_INVENTORY,
    warehouse.delimited_round_trip: warehouse_sql.ORDERS_TEXT_ROUND_TRIP,
    warehouse.register_existing_partitions: warehouse_sql.ORDER_ROWS_PER_DAY,
    warehouse.scan_catalog_table: warehouse_sql.ALL_PRODUCTS,
    warehouse.sql_category_revenue: warehouse_sql.CATEGORY_REVENUE,
    dimensions.merge_change_preview: dimensions_sql.PRODUCT_MERGE_PREVIEW,
    dimensions.dedupe_dimension_in_place: dimensions_sql.DEDUPLICATED_PRODUCTS,
    dimensions.assign_order_keys: dimensions_sql.ORDER_KEYS,
    dimensions.infer_missing_products: dimensions_sql.PRODUCTS_WITH_PLACEHOLDERS,
    dimensions.orders_with_product_keys: dimensions_sql.ORDERS_WITH_PRODUCT_KEYS,
    dimensions.show_sales_attribution: dimensions_sql.SHOW_SALES,
    dimensions.surrogate_key_conflicts: dimensions_sql.KEY_CONFLICTS,
    derive.derive_order_flags: derive_sql.ORDER_FLAGS,
    derive.derive_type_errors: derive_sql.BAD_NUMBERS,
    derive.derive_chained_amounts: derive_sql.NET_AMOUNTS,
    derive.derive_with_user_function: derive_sql.BARCODE_CHECK,
    derive.load_then_derive_orders: derive_sql.DELIVERED_ORDER_FLAGS,
    derive.text_warehouse_refresh: derive_sql.ORDER_PRODUCTS_TEXT_ROUND_TRIP,
    sheets.label_sheet_rows: sheets_sql.WIDE_RECORDS,
    sheets.unpivot_sheet_scores: sheets_sql.LONG_SCORES,
    sheets.sheet_cell_rejects: sheets_sql.REJECTED_CELLS,
    scores.score_period_deltas: scores_sql.SCORE_CHANGES_WITHIN_SHEETS,
    scores.missing_score_months: scores_sql.MISSING_MONTHS,
    scores.bottler_group_lookup: scores_sql.GROUP_COVERAGE,
    scores.score_restatements: scores_sql.RESTATED_SCORES,
    scores.top_bottlers: scores_sql.TOP_BOTTLERS,
    scores.order_revenue_scorecard: scores_sql.REVENUE_SCORECARD,
    browse.list_categories: browse_sql.CATEGORIES,
    browse.list_reports: browse_sql.REPORTS_PER_CATEGORY,
    browse.selector_tree: browse_sql.SELECTOR_TREES,
    browse.report_lookup: browse_sql.OVERALL_SCORE_REPORTS,
    browse.stale_report_keys: browse_sql.STALE_KEYS,
    records.author_books: records_sql.BOOKS_PER_AUTHOR,
    records.author_book_pages: records_sql.PAGINATED_BOOKS,
    records.author_page: records_sql.PAGINATED_AUTHORS,
    records.create_authors: records_sql.CREATED_AUTHORS,
    records.create_books: records_sql.CREATED_BOOKS,
    records.update_books: records_sql.UPDATED_BOOKS,
    records.delete_cascade: records_sql.RECORDS_AFTER_DELETES,
    jobs.project_job_plan: jobs_sql.JOB_PLAN,
    jobs.create_project_jobs: jobs_sql.JOB_DEFINITIONS,
    jobs.project_start_jobs: jobs_sql.START_JOBS,
    jobs.project_graph_records: jobs_sql.SHOP_RECORDS,
    jobs.project_removal_impact: jobs_sql.REMOVAL_IMPACT,
    jobs.job_hierarchy: jobs_sql.JOB_HIERARCHY,
    jobs.undeclared_jobs: jobs_sql.UNDECLARED_JOBS,
    jobs.job_run_levels: jobs_sql.RUN_LEVELS,
    jobs.job_failure_impact: jobs_sql.FAILURE_IMPACT,
    jobs.job_graph_components: jobs_sql.CONNECTED_COMPONENTS,
    jobs.job_cycles: jobs_sql.CYCLES,
    streams.stream_derive_order_flags: derive_sql.ORDER_FLAGS,
    streams.stream_partition_load: streams_sql.LATEST_STOCK_DELIVERY_PER_DAY,
    streams.stream_score_deltas: streams_sql.CURRENT_SCORE_CHANGES,
    streams.stream_score_reports: streams_sql.CHANNEL_BOTTLER_REPORTS,
    streams.stream_book_edits: streams_sql.EDITED_BOOKS,
    scheduled.scheduled_expression_job: scheduled_sql.STOCK_SUMMARY,
    scheduled.scheduled_dashboard_job: scheduled_sql.DAILY_SALES,
}
