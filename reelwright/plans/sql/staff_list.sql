SELECT staff_id AS id, first_name || ' ' || last_name AS name, a.address,
       postal_code AS "zip code", phone, city, country, store_id AS sid
FROM staff JOIN address a USING (address_id)
