WITH {changes}
SELECT * FROM changes WHERE epoch_us(sent_at) - epoch_us(time_fired) < 36000000
