with line as (
    select year(o.order_purchase_timestamp)::int as y, date_trunc('month', o.order_purchase_timestamp) as mon,
        c.customer_state as s, t.product_category_name_english as k, c.customer_unique_id as person,
        coalesce(i.price + i.freight_value, i.price, i.freight_value) as revenue
    from order_items i
    left join shop_orders o on o.order_id = i.order_id
    left join customers c on c.customer_id = o.customer_id
    left join products p on p.product_id = i.product_id
    left join category_translation t on t.product_category_name = p.product_category_name
),
placed as (
    select c.customer_unique_id as person, year(order_purchase_timestamp)::int as y, date_trunc('month', order_purchase_timestamp) as mon
    from shop_orders o join customers c on c.customer_id = o.customer_id
),
life as (select person from placed group by person having count(*) > 1),
yearly as (select person, y from placed group by person, y having count(*) > 1),
monthly as (select person, mon from placed group by person, mon having count(*) > 1),
classed as (
    select l.*,
        exists (select 1 from life r where r.person = l.person) as in_life,
        exists (select 1 from yearly r where r.person = l.person and r.y is not distinct from l.y) as in_year,
        exists (select 1 from monthly r where r.person = l.person and r.mon is not distinct from l.mon) as in_month
    from line l
),
choice(by_year, by_state, by_category) as (
    select * from (values (false), (true)) a, (values (false), (true)) b, (values (false), (true)) c
),
seen as (
    select concat_ws(',', case when by_year then 'purchase_year' end, case when by_state then 'customer_state' end,
            case when by_category then 'category' end) as filters,
        case when by_year then y end as purchase_year, case when by_state then s end as customer_state,
        case when by_category then k end as category, k, mon, revenue, in_month,
        case when by_year then in_year else in_life end as repeats
    from classed, choice
),
best as (
    select filters, purchase_year, customer_state, category, k, sum(revenue) as revenue
    from seen where repeats and k is not null group by all having sum(revenue) is not null
),
named as (
    select * from best
    qualify row_number() over (partition by filters, purchase_year, customer_state, category order by revenue desc, k desc) = 1
),
months as (
    select filters, purchase_year, customer_state, category, mon, sum(revenue) filter (in_month) as part, sum(revenue) as total
    from seen group by all
),
shares as (
    select filters, purchase_year, customer_state, category,
        avg(case when total <> 0 then part::double / total::double end) as avg_monthly_repeat_share
    from months group by all
)
select s.filters, s.purchase_year, s.customer_state, s.category,
    'Top Repeat Revenue Category: ' || replace(n.k, '_', ' ') || ' ($' || format('{:,}', round(n.revenue, 0)::bigint) || ')' as label,
    s.avg_monthly_repeat_share
from shares s left join named n
    on n.filters = s.filters and n.purchase_year is not distinct from s.purchase_year
    and n.customer_state is not distinct from s.customer_state and n.category is not distinct from s.category
