select match_id, feature,
    avg(value) over all_matches as feature_mean,
    if(min(value) over all_matches = max(value) over all_matches, 1, stddev_pop(value) over all_matches)
        as feature_scale,
    (value - feature_mean) / feature_scale as scaled_value
from (unpivot ${match_features} on columns(* exclude (match_id, result)) into name feature value value)
window all_matches as (partition by feature)
