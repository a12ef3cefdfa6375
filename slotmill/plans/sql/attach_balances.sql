-- Stored opening, bought and promotional balances of users with coin events.
WITH users AS (
  SELECT DISTINCT project, seq_uid FROM event_facts
  WHERE contains(event, 'audit.produce.buy.coin') OR contains(event, 'audit.produce.promotion.coin')
     OR contains(event, 'audit.consume.cost')
), bal AS (
  SELECT project, seq_uid,
         max(val_long) FILTER (WHERE prop = 'coin_initialstatus') AS opening,
         max(val_long) FILTER (WHERE prop = 'coin_buy') AS bought,
         max(val_long) FILTER (WHERE prop = 'coin_promotion') AS promo
  FROM profile_values GROUP BY project, seq_uid
)
SELECT u.project, u.seq_uid, coalesce(opening, 0)::BIGINT AS opening, coalesce(bought, 0)::BIGINT AS bought,
       coalesce(promo, 0)::BIGINT AS promo
FROM users u LEFT JOIN bal USING (project, seq_uid)
