-- with: logged_profits
SELECT trade_log.*, profit FROM trade_log JOIN logged_profits USING (log_id)
