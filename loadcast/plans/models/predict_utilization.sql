-- The outputs of both live models inside the default range.
-- uses: live_predictions
SELECT * FROM live_predictions WHERE time > 1501758105 AND time < 1502196168
