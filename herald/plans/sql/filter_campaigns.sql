-- Campaigns whose channel is exactly 'sms'.
SELECT * FROM campaigns WHERE channel = 'sms'
