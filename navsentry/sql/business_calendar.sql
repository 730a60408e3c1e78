-- needs: feed_calendar
-- Weekdays of the feed's date range.
SELECT price_date, day_idx FROM calendar
