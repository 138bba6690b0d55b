with classes as (
    select outcome,
        count(*) filter (result = outcome) as support,
        count(*) filter (result = outcome and predicted = 'A') as n_pred_a,
        count(*) filter (result = outcome and predicted = 'D') as n_pred_d,
        count(*) filter (result = outcome and predicted = 'H') as n_pred_h,
        coalesce(avg((result = predicted)::int) filter (predicted = outcome), 0) as class_precision,
        coalesce(avg((result = predicted)::int) filter (result = outcome), 0) as class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) as f1,
        coalesce(avg((result = predicted)::int), 0) as accuracy
    from unnest(['A', 'D', 'H']) outcomes (outcome) left join ${judged_forecasts} on true
    group by outcome
),
weighted as (select *, unnest(['macro', 'weighted']) as average, unnest([1, support]) as weight from classes)
select * from classes
union all
select average, sum(columns('support|n_pred_.'))::bigint,
    coalesce(sum(weight * columns('class_.*|f1')) / nullif(sum(weight), 0), 0), max(accuracy)
from weighted
group by average
