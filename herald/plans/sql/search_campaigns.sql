-- Campaigns whose lower-cased name or template contains 'offer'.
SELECT * FROM campaigns WHERE contains(lower(name), 'offer') OR contains(lower(base_template), 'offer')
