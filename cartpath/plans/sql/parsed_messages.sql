-- Shared DuckDB definitions: typed events and rule versions from the raw topics,
-- written independently of the Spark code from the message rules.
ev_msg AS (
    SELECT DISTINCT seq, timezone('UTC', arrival_ts) AS arrival_ts, value FROM event_messages
),
ev_json AS (
    SELECT seq, arrival_ts, value,
           coalesce(json_valid(value), false)
               AND regexp_matches(value, '^[ \t\r\n]*\{') AS is_obj
    FROM ev_msg
),
ev_fields AS (
    SELECT seq, arrival_ts, value, is_obj,
           CASE WHEN is_obj THEN json_extract(value, '$.userId') END AS j_user,
           CASE WHEN is_obj THEN json_extract(value, '$.channel') END AS j_channel,
           CASE WHEN is_obj THEN json_extract(value, '$.eventType') END AS j_type,
           CASE WHEN is_obj THEN json_extract(value, '$.eventTime') END AS j_time,
           CASE WHEN is_obj THEN json_extract(value, '$.data') END AS j_data
    FROM ev_json
),
ev_typed AS (
    SELECT seq, arrival_ts, value, is_obj,
           CASE WHEN json_type(j_user) <> 'NULL' THEN json_extract_string(j_user, '$') END AS user_id,
           CASE WHEN json_type(j_channel) <> 'NULL' THEN json_extract_string(j_channel, '$') END AS channel,
           CASE WHEN json_type(j_type) <> 'NULL' THEN json_extract_string(j_type, '$') END AS event_type,
           CASE WHEN json_type(j_data) <> 'NULL' THEN CAST(j_data AS VARCHAR) END AS data,
           j_time IS NOT NULL AND json_type(j_time) <> 'NULL' AS has_time,
           CASE
               WHEN json_type(j_time) IN ('BIGINT', 'UBIGINT')
                    AND TRY_CAST(CAST(j_time AS VARCHAR) AS BIGINT) BETWEEN 0 AND 253402300799999
                   THEN make_timestamp(TRY_CAST(CAST(j_time AS VARCHAR) AS BIGINT) * 1000)
               WHEN json_type(j_time) = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(j_time, '$'), '[0-9]+')
                    AND TRY_CAST(json_extract_string(j_time, '$') AS BIGINT) BETWEEN 0 AND 253402300799999
                   THEN make_timestamp(TRY_CAST(json_extract_string(j_time, '$') AS BIGINT) * 1000)
               WHEN json_type(j_time) = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(j_time, '$'),
                                          '[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(json_extract_string(j_time, '$'), '%Y-%m-%d_%H:%M:%S')
           END AS event_time,
           CASE WHEN json_type(json_extract(j_data, '$.productId')) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(CAST(json_extract(j_data, '$.productId') AS VARCHAR) AS BIGINT) END AS product_id,
           CASE WHEN json_type(json_extract(j_data, '$.price')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND regexp_full_match(CAST(json_extract(j_data, '$.price') AS VARCHAR), '-?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(CAST(json_extract(j_data, '$.price') AS VARCHAR) AS DECIMAL(18, 2)) END AS price,
           CASE WHEN json_type(json_extract(j_data, '$.amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND regexp_full_match(CAST(json_extract(j_data, '$.amount') AS VARCHAR), '-?[0-9]+(\.[0-9]{1,2})?')
                THEN TRY_CAST(CAST(json_extract(j_data, '$.amount') AS VARCHAR) AS DECIMAL(18, 2)) END AS amount
    FROM ev_fields
),
ev_classified AS (
    SELECT *,
           CASE
               WHEN NOT is_obj THEN 'malformed_json'
               WHEN user_id IS NULL OR channel IS NULL OR event_type IS NULL OR data IS NULL OR NOT has_time
                   THEN 'missing_field'
               WHEN event_type NOT IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
                   THEN 'unknown_event_type'
               WHEN event_time IS NULL THEN 'bad_event_time'
           END AS reason
    FROM ev_typed
),
events AS (
    SELECT seq, arrival_ts, user_id, channel, event_type, event_time, data, product_id, price, amount
    FROM ev_classified WHERE reason IS NULL
),
cfg_msg AS (
    SELECT DISTINCT seq, timezone('UTC', arrival_ts) AS arrival_ts, value FROM config_messages
),
cfg_json AS (
    SELECT seq, arrival_ts, value,
           coalesce(json_valid(value), false) AND regexp_matches(value, '^[ \t\r\n]*\{') AS is_obj
    FROM cfg_msg
),
cfg_fields AS (
    SELECT seq, arrival_ts, value, is_obj,
           CASE WHEN is_obj THEN json_extract(value, '$.channel') END AS j_channel,
           CASE WHEN is_obj THEN json_extract(value, '$.registerDate') END AS j_reg,
           CASE WHEN is_obj THEN json_extract(value, '$.historyPurchaseTimes') END AS j_hist,
           CASE WHEN is_obj THEN json_extract(value, '$.maxPurchasePathLength') END AS j_max
    FROM cfg_json
),
cfg_typed AS (
    SELECT seq, arrival_ts, value, is_obj,
           CASE WHEN is_obj AND json_type(j_channel) <> 'NULL' THEN json_extract_string(j_channel, '$') END AS channel,
           CASE WHEN is_obj AND json_type(j_reg) <> 'NULL' THEN json_extract_string(j_reg, '$') END AS register_date,
           is_obj AND j_hist IS NOT NULL AND json_type(j_hist) <> 'NULL' AS has_hist,
           is_obj AND j_max IS NOT NULL AND json_type(j_max) <> 'NULL' AS has_max,
           CASE WHEN json_type(j_hist) IN ('BIGINT', 'UBIGINT')
                     OR (json_type(j_hist) = 'VARCHAR' AND regexp_full_match(json_extract_string(j_hist, '$'), '-?[0-9]+'))
                THEN TRY_CAST(json_extract_string(j_hist, '$') AS INTEGER) END AS history_purchase_times,
           CASE WHEN json_type(j_max) IN ('BIGINT', 'UBIGINT')
                     OR (json_type(j_max) = 'VARCHAR' AND regexp_full_match(json_extract_string(j_max, '$'), '-?[0-9]+'))
                THEN TRY_CAST(json_extract_string(j_max, '$') AS INTEGER) END AS max_purchase_path_length
    FROM cfg_fields
),
cfg_classified AS (
    SELECT *,
           CASE
               WHEN NOT is_obj THEN 'malformed_json'
               WHEN channel IS NULL OR register_date IS NULL OR NOT has_hist OR NOT has_max THEN 'missing_field'
               WHEN history_purchase_times IS NULL OR max_purchase_path_length IS NULL THEN 'bad_integer'
           END AS reason
    FROM cfg_typed
),
configs AS (
    SELECT seq AS config_seq, arrival_ts AS valid_from, channel, register_date,
           history_purchase_times, max_purchase_path_length
    FROM cfg_classified WHERE reason IS NULL
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY channel ORDER BY valid_from, config_seq) AS valid_to
    FROM configs
),
segmented AS (
    SELECT *,
           coalesce(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
               PARTITION BY user_id, channel ORDER BY arrival_ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path_id
    FROM events
),
paths AS (
    SELECT user_id, channel, path_id,
           CAST(count(*) AS INTEGER) AS purchase_path_length,
           CAST(count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS INTEGER) AS views,
           CAST(count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS INTEGER) AS adds,
           CAST(count(*) FILTER (WHERE event_type = 'REMOVE_FROM_CART') AS INTEGER) AS removes,
           CAST(count(*) FILTER (WHERE event_type = 'PURCHASE') AS INTEGER) AS purchases,
           min(arrival_ts) AS opened_at,
           max(CASE WHEN event_type = 'PURCHASE' THEN arrival_ts END) AS closed_at,
           max(arrival_ts) AS last_arrival_ts
    FROM segmented GROUP BY user_id, channel, path_id
),
closed AS (SELECT * FROM paths WHERE closed_at IS NOT NULL),
judged AS (
    SELECT c.*, v.config_seq, v.history_purchase_times, v.max_purchase_path_length,
           coalesce(v.history_purchase_times < 10 AND c.purchase_path_length > v.max_purchase_path_length, false) AS alert
    FROM closed c LEFT JOIN versions v
      ON v.channel = c.channel AND v.valid_from <= c.closed_at AND (v.valid_to IS NULL OR c.closed_at < v.valid_to)
),
alerts AS (
    SELECT user_id, channel, path_id, closed_at, purchase_path_length,
           map_from_entries(list_filter([
               {'k': 'ADD_TO_CART', 'v': adds}, {'k': 'PURCHASE', 'v': purchases},
               {'k': 'REMOVE_FROM_CART', 'v': removes}, {'k': 'VIEW_PRODUCT', 'v': views}],
               lambda x: x.v > 0)) AS event_type_counts,
           adds, purchases, removes, views
    FROM judged WHERE alert
),
al_msg AS (
    SELECT DISTINCT seq, timezone('UTC', arrival_ts) AS arrival_ts, value FROM alert_messages
),
al_json AS (
    SELECT *, coalesce(json_valid(value), false) AND regexp_matches(value, '^[ \t\r\n]*\{') AS is_obj FROM al_msg
),
al_fields AS (
    SELECT seq, arrival_ts, value, is_obj,
           CASE WHEN is_obj THEN json_extract(value, '$.userId') END AS j_user,
           CASE WHEN is_obj THEN json_extract(value, '$.channel') END AS j_channel,
           CASE WHEN is_obj THEN json_extract(value, '$.purchasePathLength') END AS j_len,
           CASE WHEN is_obj THEN json_extract(value, '$.eventTypeCounts') END AS j_counts
    FROM al_json
),
al_typed AS (
    SELECT seq, arrival_ts, value, j_counts,
           CASE WHEN json_type(j_user) = 'VARCHAR' THEN json_extract_string(j_user, '$') END AS user_id,
           CASE WHEN json_type(j_channel) = 'VARCHAR' THEN json_extract_string(j_channel, '$') END AS channel,
           CASE WHEN json_type(j_len) IN ('BIGINT', 'UBIGINT')
                     OR (json_type(j_len) = 'VARCHAR' AND regexp_full_match(json_extract_string(j_len, '$'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j_len, '$') AS INTEGER) END AS purchase_path_length,
           CASE WHEN json_type(j_counts) = 'OBJECT' THEN json_keys(j_counts) END AS count_keys
    FROM al_fields
),
al_decoded AS (
    SELECT seq, arrival_ts, value, user_id, channel, purchase_path_length,
           map_from_entries(list_transform(count_keys, lambda k: {'k': k,
               'v': TRY_CAST(CAST(json_extract(j_counts, '$."' || k || '"') AS VARCHAR) AS INTEGER)})) AS event_type_counts
    FROM al_typed
    WHERE user_id IS NOT NULL AND channel IS NOT NULL AND purchase_path_length IS NOT NULL
      AND count_keys IS NOT NULL
      AND coalesce(list_bool_and(list_transform(count_keys, lambda k:
              json_type(j_counts, '$."' || k || '"') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(CAST(json_extract(j_counts, '$."' || k || '"') AS VARCHAR) AS INTEGER) IS NOT NULL)), true)
),
al_grouped AS (
    SELECT *, sum(CASE WHEN gap_us IS NOT NULL AND gap_us <= 60000000 THEN 0 ELSE 1 END) OVER (
               PARTITION BY value ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM (SELECT *, epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER (PARTITION BY value ORDER BY arrival_ts, seq)) AS gap_us
          FROM al_decoded)
),
al_clean AS (
    SELECT min(seq) AS seq, min(arrival_ts) AS arrival_ts, any_value(user_id) AS user_id, any_value(channel) AS channel,
           any_value(purchase_path_length) AS purchase_path_length, any_value(event_type_counts) AS raw_counts,
           CAST(count(*) AS INTEGER) AS copies
    FROM al_grouped GROUP BY value, grp
),
alert_rows AS (
    SELECT seq, arrival_ts, user_id, channel, purchase_path_length,
           map_from_entries(list_filter(map_entries(raw_counts), lambda e: e.value <> 0)) AS event_type_counts,
           copies,
           purchase_path_length = coalesce(list_sum(map_values(raw_counts)), 0)
           AND coalesce(list_sum(list_transform(list_filter(map_entries(raw_counts), lambda e: e.key = 'PURCHASE'),
                                               lambda e: e.value)) = 1, false) AS consistent
    FROM al_clean
)
