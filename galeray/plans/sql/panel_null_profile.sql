SELECT
    column_name,
    row_count - filled AS missing,
    row_count,
    row_number() OVER (ORDER BY filled, column_name)::INT AS rank
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM build_model_panel)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
QUALIFY rank <= 20
