SELECT *, copies + credits + categories = 0 AS deleted FROM ${plans/short_film_dependents}
