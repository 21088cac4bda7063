with mismatched as (
    select i.order_id
    from (select order_id, sum(price + freight_value) as total from order_items group by order_id) i
    join (select order_id, sum(payment_value) as total from order_payments group by order_id) p on p.order_id = i.order_id
    where round(i.total, 2) <> round(p.total, 2)
),
odd as (
    select order_id from shop_orders
    where order_delivered_carrier_date < order_approved_at or order_delivered_customer_date < order_delivered_carrier_date
),
version(version, order_id) as (
    select 'without_anomalies', order_id from odd
    union all select 'without_mismatches', order_id from mismatched
    union all select distinct 'without_either', order_id from (select order_id from odd union select order_id from mismatched)
),
versions(version) as (values ('all_orders'), ('without_anomalies'), ('without_mismatches'), ('without_either')),
placed as (
    select v.version, o.order_id, c.customer_unique_id as person
    from versions v cross join shop_orders o left join customers c on c.customer_id = o.customer_id
    where not exists (select 1 from version x where x.version = v.version and x.order_id = o.order_id)
),
payment as (
    select v.version, p.order_id, sum(p.payment_value) as total
    from versions v cross join order_payments p
    where not exists (select 1 from version x where x.version = v.version and x.order_id = p.order_id)
    group by all
),
buyers as (select version, person, count(*) as n from placed where person is not null group by all),
payers as (
    select o.version, o.person, count(*) as n, sum(p.total) as revenue
    from placed o join payment p on p.version = o.version and p.order_id = o.order_id where o.person is not null group by all
),
-- num / den is the figure in hundredths, both whole numbers
ratio(version, metric, num, den) as (
    select version, 'repeat_rate_percent', 10000 * count(*) filter (n > 1), count(*) from buyers group by version
    union all select version, 'repeat_revenue_percent', 1000000 * coalesce(sum(revenue) filter (n > 1), 0), 100 * sum(revenue) from payers group by version
    union all select version, 'avg_spend_onetime', 100 * sum(revenue) filter (n = 1), count(revenue) filter (n = 1) from payers group by version
    union all select version, 'avg_spend_repeat_customer', 100 * sum(revenue) filter (n > 1), count(revenue) filter (n > 1) from payers group by version
),
figure(version, metric, value) as (
    select version, 'total_revenue', sum(total)::decimal(38, 2) from payment group by version
    union all select version, 'total_orders', count(*)::decimal(38, 2) from placed group by version
    union all select version, metric,
        case when den <> 0 then ((2 * num::hugeint + den::hugeint) // (2 * den::hugeint))::decimal(36, 2) * 0.01 end
    from ratio
)
select metric, max(value) filter (version = 'all_orders')::decimal(38, 2) as all_orders,
    max(value) filter (version = 'without_anomalies')::decimal(38, 2) as without_anomalies,
    max(value) filter (version = 'without_mismatches')::decimal(38, 2) as without_mismatches,
    max(value) filter (version = 'without_either')::decimal(38, 2) as without_either
from figure group by metric
