with placed as (
    select c.customer_unique_id as person, date_trunc('month', o.order_purchase_timestamp)::date as mon,
        coalesce((select sum(p.payment_value) from order_payments p where p.order_id = o.order_id), 0) as revenue
    from shop_orders o join customers c on c.customer_id = o.customer_id
    where o.order_purchase_timestamp is not null
),
born as (select person, min(mon) as cohort from placed group by person),
cohorts as (select cohort, count(*) as people from born group by cohort),
paid as (
    select cohort, date_diff('month', cohort, mon) as age, sum(revenue) as revenue
    from placed join born using (person) group by all
),
latest as (select max(mon) as last from placed),
reached as (select c.cohort, c.people, a.age from cohorts c, latest, range(0, 1000) a(age) where a.age <= date_diff('month', c.cohort, last)),
value as (
    select r.age, sum(coalesce(p.revenue, 0))::double / sum(r.people) as value
    from reached r left join paid p on p.cohort = r.cohort and p.age = r.age group by r.age
),
ahead as (select (last + to_months(n::int))::date as purchase_month from latest, range(1, 13) s(n) where last is not null),
expected as (
    select a.purchase_month, sum(c.people * coalesce(v.value, 0)) as expected_revenue
    from ahead a cross join cohorts c left join value v on v.age = date_diff('month', c.cohort, a.purchase_month)
    group by a.purchase_month
),
compared as (
    select purchase_month, expected_revenue,
        coalesce((select sum(revenue) from placed where mon = (purchase_month - to_months(12))::date), 0)::decimal(38, 2) as revenue_year_earlier
    from expected
)
select *, case when revenue_year_earlier <> 0 then 100 * expected_revenue / revenue_year_earlier::double end as sustained_percent from compared
