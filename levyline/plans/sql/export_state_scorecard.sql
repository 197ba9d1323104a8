-- uses: state_scorecard
SELECT * FROM state_scorecard
