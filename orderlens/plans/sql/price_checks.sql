SELECT CAST(count_if(price < 0) AS BIGINT) AS negative_price,
  CAST(count_if(freight_value < 0) AS BIGINT) AS negative_freight,
  CAST(count_if(price = 0) AS BIGINT) AS zero_price_items FROM order_items
