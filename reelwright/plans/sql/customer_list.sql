SELECT customer_id AS id, first_name || ' ' || last_name AS name, a.address,
       postal_code AS "zip code", phone, city, country,
       if(activebool, 'active', '') AS notes, store_id AS sid
FROM renter JOIN address a USING (address_id)
