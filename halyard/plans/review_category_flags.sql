SELECT business_id, CASE WHEN len(categories) > 0 THEN CAST(len(categories) AS INTEGER) END AS categories_n,
       coalesce(list_contains(categories, 'Restaurants'), false) AS is_restaurant,
       CASE WHEN len(neighborhoods) > 0 THEN neighborhoods[1] END AS neighborhood,
       lower(trim(city)) AS city_norm, open
FROM businesses
