-- Campaigns with channel 'whatsapp' and status 'sending'.
SELECT count(*) AS n FROM campaigns WHERE channel = 'whatsapp' AND status = 'sending'
