with ranked as (
    select c.customer_unique_id as person, o.order_id,
        row_number() over (partition by c.customer_unique_id order by o.order_purchase_timestamp, o.order_id) as n
    from shop_orders o join customers c on c.customer_id = o.customer_id
    where o.order_purchase_timestamp is not null
),
bought as (
    select distinct r.person, r.n, t.product_category_name_english as category
    from ranked r join order_items i on i.order_id = r.order_id
    join products p on p.product_id = i.product_id
    join category_translation t on t.product_category_name = p.product_category_name
    where r.n <= 2 and t.product_category_name_english is not null
),
back as (select person from bought group by person having count(distinct n) = 2),
firsts as (select b.* from bought b join back using (person) where n = 1),
seconds as (select b.* from bought b join back using (person) where n = 2),
pairs as (
    select f.category as first_category, s.category as next_category, count(*) as customers
    from firsts f join seconds s using (person) group by all
)
select first_category, next_category, customers,
    100.0::double * customers / (select count(*) from firsts where category = first_category) as next_percent,
    (100.0::double * customers / (select count(*) from firsts where category = first_category))
        / (100.0::double * (select count(*) from seconds where category = next_category) / (select count(*) from back)) as lift
from pairs
