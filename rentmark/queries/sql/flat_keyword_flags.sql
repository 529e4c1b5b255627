-- The keyword flags of each flat.
-- uses: canonical_flats
SELECT offer_id,
    coalesce(regexp_matches(amenities, 'Мебель на кухне|Мебельнакухне')::INT, 0) AS kitchen_furniture,
    coalesce(regexp_matches(amenities, 'Мебель в комнатах|Мебельвкомнатах')::INT, 0) AS furniture_in_rooms,
    coalesce(regexp_matches(amenities, 'Стиральная машина|Стиральнаямашина')::INT, 0) AS washing_machine,
    coalesce(regexp_matches(amenities, 'Плита')::INT, 0) AS stove,
    coalesce(regexp_matches(amenities, 'Холодильник')::INT, 0) AS refrigerator,
    coalesce(regexp_matches(amenities, 'Посудомоечная машина|Посудомоечнаямашина')::INT, 0) AS dishwasher,
    coalesce(regexp_matches(amenities, 'Телевизор')::INT, 0) AS tv,
    coalesce(regexp_matches(amenities, 'Кондиционер')::INT, 0) AS air_conditioner,
    coalesce(regexp_matches(amenities, 'Микроволновая печь|Микроволноваяпечь')::INT, 0) AS microwave,
    coalesce(regexp_matches(amenities, 'Интернет')::INT, 0) AS internet,
    coalesce(regexp_matches(infrastructure, 'Школа')::INT, 0) AS school,
    coalesce(regexp_matches(infrastructure, 'Детский сад|Детскийсад')::INT, 0) AS kindergarten,
    coalesce(regexp_matches(infrastructure, 'Торговый центр|Торговыйцентр')::INT, 0) AS shopping_center,
    coalesce(regexp_matches(infrastructure, 'Парк')::INT, 0) AS park,
    coalesce(regexp_matches(amenities, 'Фитнес')::INT, 0) AS fitness
FROM canonical_flats
