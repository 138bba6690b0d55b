select prediction_id, user_id,
    row_number() over (partition by user_id order by created_at desc nulls first, prediction_id desc)::int
        as history_no,
    * exclude (prediction_id, user_id, season_id)
from user_predictions
qualify history_no <= 50
